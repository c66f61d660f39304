"""Repair conversation structure with minimum-cost edits, found by the auction algorithm.

Spark sorts the rows, detects faults and applies the edits; the solver receives only one character per
row. No task holds more than one segment of a conversation in memory. For a multi-segment conversation,
each segment is solved for all pairs of entry and exit states, and a second shortest-path search over
those results selects the states at the segment boundaries.
"""

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    expr,
    isnotnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    rtrim,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    upper,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_type

from starcast.llm import edit_lattice
from starcast.llm.corpus import text_or_empty
from starcast.llm.edit_lattice import (
    AFTER_USER,
    END,
    MUST_DELETE,
    START,
    EditCosts,
    SegmentPath,
)
from starcast.operators.joins import lookup
from starcast.operators.ranking import with_running_total
from starcast.storage.scratch import discard, materialize

SEGMENT_ROWS = 1024
# Every this many bytes of text count as one extra row, which also bounds a segment's size in bytes.
ROW_OVERHEAD_BYTES = 4096
# Allowed (previous, next) pairs of role initials.
VALID_ROLE_TRANSITIONS = {("s", "u"), ("u", "a"), ("a", "u")}
COUNT_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

_NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"
_WHITESPACE = " \t\n\v\f\r"
_EDITS_TYPE = pa.list_(
    pa.struct(
        {
            "edit": pa.string(),
            "cost": pa.int64(),
            "done": pa.int32(),
            "state": pa.int32(),
        }
    )
)
_SEGMENT_PATHS_TYPE = pa.list_(
    pa.struct(
        {
            "entry": pa.int32(),
            "exit": pa.int32(),
            "cost": pa.int64(),
            "audit": pa.string(),
        }
    )
)
_REPORT_TYPE = pa.struct(
    dict.fromkeys(("conv_id", *COUNT_COLUMNS), pa.int64())
    | dict.fromkeys(("audit", "repaired_sha256"), pa.string())
)


def repair_conversations(
    turns_df: DataFrame,
    costs: EditCosts = EditCosts(),
    segment_rows: int = SEGMENT_ROWS,
) -> DataFrame:
    """Compute the edits that make each conversation in ``turns_df`` (``conv_id``, ``turn``, ``role``, ``text``) valid.

    A valid conversation is either empty, or an optional system row followed by user/assistant pairs.
    Roles are matched by their first letter. A row's ``fault`` is the first that applies of ``blank``,
    ``duplicate`` (same role and text as an earlier row) and ``truncated`` (does not end in ``.``, ``!``
    or ``?``). Blank and duplicate rows are always deleted. Ties in cost are broken by the ASCII order
    of the edit sequence.

    Returns ``conv_id``, an increasing ``segment`` number, ``is_whole`` (whether the segment is the entire
    conversation) and the ordered ``steps``. Each step has the ``edit`` (D, I, K or R), its ``cost``, the
    original ``turn``, ``fault`` and ``old_role`` (null for an inserted row), and the resulting ``role``
    and ``text``.

    Rows are sorted by turn (nulls first), role and text, so a repeated row is flagged as a duplicate of
    its first occurrence. A null role or text is treated as empty, and rows with a null id form a single
    conversation. Texts and conversations may have any length. Other columns are dropped, and empty
    input produces empty output.
    """
    id_cols = (col(name).cast("long") for name in ("conv_id", "turn"))
    normalised_df = turns_df.select(
        *id_cols, *(text_or_empty(name).alias(name) for name in ("role", "text"))
    )
    weight = expr(f"1 + octet_length(text) DIV {ROW_OVERHEAD_BYTES}")
    long_convs_df = materialize(
        normalised_df.groupBy("conv_id")
        .agg(F.sum(weight).alias("size"))
        .where(f"size > {segment_rows:d}")
    )
    sized_df = lookup(normalised_df, long_convs_df)

    short_turns_df = sized_df.where("size IS NULL").withColumns(
        {"segment": lit(0).cast("long"), "is_known": lit(False)}
    )
    segments_df = _aggregate_segments(short_turns_df).withColumns(
        {"entry": lit(START), "exit": lit(END), "is_whole": lit(True)}
    )
    if not long_convs_df.isEmpty():
        long_segments_df = _segment_long_conversations(
            sized_df.where("size IS NOT NULL").drop("size"), weight, segment_rows
        )
        segments_df = segments_df.unionByName(
            _add_boundary_states(long_segments_df, costs).withColumn(
                "is_whole", lit(False)
            )
        )
    return _compute_edits(segments_df, costs)


def get_repaired_turns(repairs_df: DataFrame) -> DataFrame:
    """Return one row per repaired turn; sort by ``segment`` and ``place`` to recover conversation order."""
    retained_steps = F.filter("steps", lambda step: step.edit != "D")
    exploded_df = repairs_df.select(
        "conv_id", "segment", posexplode(retained_steps).alias("place", "step")
    )
    return exploded_df.select(
        "conv_id",
        "segment",
        "place",
        "step.role",
        "step.text",
        "step.edit",
        "step.turn",
    )


def build_repair_report(
    repairs_df: DataFrame, expected_df: DataFrame | None = None
) -> DataFrame:
    """Aggregate the output of ``repair_conversations`` into one row per conversation.

    Each row has the number of missing turn numbers (``gaps``), a row count per fault, the number of
    ``illegal`` role transitions before the repair, the total ``cost``, the edit sequence (``audit``) and
    the ``repaired_sha256`` of the ``role:text`` lines. Any ``conv_id`` found only in ``expected_df`` is
    reported as an empty conversation. Hashing is sequential, so all segments of a conversation are
    streamed through a single task in order.
    """

    def summarise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        segments = (
            pair
            for batch in batches
            for pair in zip(batch["conv_id"].to_pylist(), batch["steps"])
        )
        reports = (
            {
                "conv_id": conv_id,
                **_summarise_steps(
                    step for _, steps in conv_segments for step in steps.as_py()
                ),
            }
            for conv_id, conv_segments in groupby(segments, itemgetter(0))
        )
        for report_batch in batched(reports, SEGMENT_ROWS):
            yield pa.RecordBatch.from_struct_array(pa.array(report_batch, _REPORT_TYPE))

    sorted_segments_df = (
        repairs_df.where("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "segment")
    )
    single_segment_df, multi_segment_df = (
        df.select("conv_id", "steps").mapInArrow(
            summarise_batches, from_arrow_type(_REPORT_TYPE)
        )
        for df in (repairs_df.where("is_whole"), sorted_segments_df)
    )
    if expected_df is None:
        return single_segment_df.union(multi_segment_df)
    reports_df = single_segment_df.union(multi_segment_df).unionByName(
        expected_df.select("conv_id").distinct(), allowMissingColumns=True
    )
    agg_exprs = (
        coalesce(F.max(name), lit(default)).alias(name)
        for name, default in _summarise_steps([]).items()
    )
    return reports_df.groupBy("conv_id").agg(*agg_exprs)


def _aggregate_segments(turns_df: DataFrame) -> DataFrame:
    """Aggregate each segment into its sorted ``rows``, their ``faults`` and a one-character-per-row ``shape``.

    The input column ``is_known`` flags rows whose role and text already occur in an earlier segment.
    """

    def detect_fault(row: Column, index: Column) -> Column:
        is_duplicate = row.is_known | (
            array_position("contents", col("contents")[index]) <= index
        )
        is_complete = substring(rtrim(row.text, lit(_WHITESPACE)), -1, 1).isin(
            ".", "!", "?"
        )
        return (
            when(~row.text.rlike(_NON_WHITESPACE_PATTERN), "blank")
            .when(is_duplicate, "duplicate")
            .when(~is_complete, "truncated")
        )

    def encode_turn(role: Column, fault: Column) -> Column:
        initial = when(role.rlike("^[sua]"), role.substr(1, 1)).otherwise("x")
        return (
            when(fault.isNull(), initial)
            .when(fault == "truncated", upper(initial))
            .otherwise(MUST_DELETE)
        )

    sorted_rows = sort_array(
        collect_list(struct("turn", "role", "text", "is_known"))
    ).alias("rows")
    return (
        turns_df.groupBy("conv_id", "segment")
        .agg(sorted_rows)
        .withColumn("contents", arrays_zip("rows.role", "rows.text"))
        .select(
            "conv_id",
            "segment",
            "rows",
            transform("rows", detect_fault).alias("faults"),
        )
        .withColumn(
            "shape", array_join(zip_with("rows.role", "faults", encode_turn), "")
        )
    )


def _segment_long_conversations(
    turns_df: DataFrame, weight: Column, segment_rows: int
) -> DataFrame:
    """Range-sort long conversations, split them into segments and materialize the ``_aggregate_segments`` result."""
    # The unique id is a tiebreaker that lets identical rows fall into different range partitions.
    numbered_df = materialize(
        turns_df.withColumn("serial", monotonically_increasing_id())
    )
    totals_df = with_running_total(
        numbered_df, ["conv_id", "turn", "role", "text", "serial"], weight, "total"
    )
    content_key = struct("conv_id", "role", unhex(sha2("text", 256)).alias("digest"))
    segmented_df = materialize(
        totals_df.withColumns(
            {"segment": expr(f"total DIV {segment_rows:d}"), "content": content_key}
        )
    )
    first_segments_df = materialize(
        segmented_df.groupBy("content").agg(F.min("segment").alias("first_segment"))
    )
    occurrences_df = materialize(segmented_df.select("content", "segment").distinct())
    duplicate_flags_df = lookup(occurrences_df, first_segments_df).selectExpr(
        "content", "segment", "segment > first_segment AS is_known"
    )
    segments_df = materialize(
        _aggregate_segments(
            segmented_df.join(duplicate_flags_df, ["content", "segment"])
        )
    )
    discard(numbered_df, segmented_df, first_segments_df, occurrences_df)
    return segments_df


def _add_boundary_states(segments_df: DataFrame, costs: EditCosts) -> DataFrame:
    """Add each materialized segment's ``entry`` and ``exit`` states in the optimal repair of its conversation."""

    @arrow_udf(from_arrow_type(_SEGMENT_PATHS_TYPE))
    def find_paths(shapes: pa.Array, is_last_flags: pa.Array) -> pa.Array:
        inputs = zip(shapes.to_pylist(), is_last_flags.to_pylist(), strict=True)
        return pa.array(
            [
                _rank_encode_audits(edit_lattice.find_segment_paths(*args, costs))
                for args in inputs
            ],
            _SEGMENT_PATHS_TYPE,
        )

    def select_states(conversation: pa.Table) -> pa.Table:
        segments = conversation.sort_by("segment")
        states = edit_lattice.find_boundary_states(
            [
                [SegmentPath(**path) for path in paths]
                for paths in segments["crossings"].to_pylist()
            ]
        )
        states = pa.array(states, pa.int32())
        return pa.table(
            {"key": segments["key"], "entry": states[:-1], "exit": states[1:]}
        )

    keyed_df = segments_df.withColumn("key", struct("conv_id", "segment"))
    last_segments_df = (
        keyed_df.groupBy("conv_id")
        .agg(F.max("key").alias("key"))
        .selectExpr("key", "true AS is_last")
    )
    paths_df = keyed_df.join(last_segments_df, "key", "left").withColumn(
        "crossings", find_paths("shape", isnotnull("is_last"))
    )
    grouped_paths = materialize(
        paths_df.select("conv_id", "segment", "key", "crossings")
    ).groupBy("conv_id")
    states_df = grouped_paths.applyInArrow(
        select_states, "key struct<conv_id: long, segment: long>, entry int, exit int"
    )
    return keyed_df.join(states_df, "key").drop("key")


def _rank_encode_audits(paths: list[SegmentPath]) -> list[SegmentPath]:
    """Replace each audit with a letter encoding its rank, since selecting boundary states only needs the sort order."""
    audits = sorted(path.audit for path in paths)
    return [
        path._replace(audit=chr(ord("a") + audits.index(path.audit))) for path in paths
    ]


def _compute_edits(segments_df: DataFrame, costs: EditCosts) -> DataFrame:
    @arrow_udf(from_arrow_type(_EDITS_TYPE))
    def find_edits(
        shapes: pa.Array, entry_states: pa.Array, exit_states: pa.Array
    ) -> pa.Array:
        inputs = zip(
            shapes.to_pylist(),
            entry_states.to_pylist(),
            exit_states.to_pylist(),
            strict=True,
        )
        paths = (edit_lattice.cheapest_edits(*args, costs) for args in inputs)
        return pa.array(
            (
                [(edit, cost, *head[:2]) for edit, cost, head in path if edit]
                for path in paths
            ),
            _EDITS_TYPE,
        )

    def build_step(edit: Column) -> Column:
        row, fault = (
            when(edit.edit != "I", col(name)[edit.done - 1])
            for name in ("rows", "faults")
        )
        role = (
            when(edit.edit.isin("D", "K"), row.role)
            .when(edit.state == AFTER_USER, "user")
            .otherwise("assistant")
        )
        fields = {
            "edit": edit.edit,
            "cost": edit.cost,
            "turn": row.turn,
            "fault": fault,
            "old_role": row.role,
        }
        fields |= {"role": role, "text": coalesce(row.text, lit(""))}
        return struct(*(value.alias(name) for name, value in fields.items()))

    edits_df = segments_df.withColumn("edits", find_edits("shape", "entry", "exit"))
    return edits_df.select(
        "conv_id", "segment", "is_whole", transform("edits", build_step).alias("steps")
    )


def _summarise_steps(steps: Iterable[dict]) -> dict:
    counts = Counter()
    audit = bytearray()
    digest = hashlib.sha256()
    prev_turn = None
    prev_initial = None
    separator = ""
    for step in steps:
        counts["cost"] += step["cost"]
        counts[step["fault"]] += 1
        audit += step["edit"].encode()
        if step["edit"] != "I":
            turn, initial = step["turn"], step["old_role"][:1]
            counts["gaps"] += 0 if prev_turn is None else max(turn - prev_turn - 1, 0)
            counts["illegal"] += (
                prev_initial is not None
                and (prev_initial, initial) not in VALID_ROLE_TRANSITIONS
            )
            prev_turn, prev_initial = turn, initial
        if step["edit"] != "D":
            digest.update(f"{separator}{step['role']}:{step['text']}".encode())
            separator = "\n"
    clamped_counts = {name: min(counts[name], 2**63 - 1) for name in COUNT_COLUMNS}
    return clamped_counts | {
        "audit": audit.decode(),
        "repaired_sha256": digest.hexdigest(),
    }
