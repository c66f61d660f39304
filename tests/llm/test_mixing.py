import random
from collections import Counter, defaultdict, deque
from fractions import Fraction

import pytest
from pyspark.sql.functions import lit, xxhash64

from starcast.llm import jobs, jobs_sql
from starcast.llm.mixing import assign_cyclic_weights, mix_sources
from tests.compare import assert_same_table, run_sql
from tests.frames import bag, make_df, get_physical_plan
from tests.llm.samples import documents

WEIGHTS = [
    ("hot", 1.0),
    ("small", 3.0),
    (None, 1.0),
    (None, 2.0),
    ("muted", 0.0),
    ("absent", 5.0),
    ("blank", 1.0),
]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    doc_specs = (
        [("hot", 10)] * 300
        + [("small", 5)] * 20
        + [(None, 8)] * 125
        + [("muted", 10)] * 5
        + [("unlisted", 10)] * 3
    )
    rng.shuffle(doc_specs)
    regular_rows = [
        (doc_id, " ".join(["word"] * size), source)
        for doc_id, (source, size) in enumerate(doc_specs)
    ]
    edge_cases = [
        (1000, None, "hot"),
        (1001, " \t\n", "blank"),
        (None, "a\u00a0b c", "hot"),
    ]
    return regular_rows + edge_cases + [(1002, "x\ty\nz", "small")] * 6


@pytest.fixture(scope="module")
def mix(spark, rows):
    return mix_sources(
        documents(spark, rows),
        make_df(spark, WEIGHTS, "source string, weight double"),
        0.6,
        2,
    )


def test_redistributes_unused_budget_of_exhausted_source(rows, mix):
    # The budget is 0.6 * 4200 = 2520. "small" is capped at 2 * 118, and the remainder is split 1:2.
    expected = {
        "hot": 2284 / 3,
        None: 2 * 2284 / 3,
        "small": 236,
        "muted": 0,
        "unlisted": 0,
        "blank": 0,
    }
    result = mix.documents.collect()
    sampled_sizes = Counter()
    for row in result:
        sampled_sizes[row.source] += row.size * row.repeats
    assert Counter(row.doc_id for row in result) == Counter(row[0] for row in rows)
    assert {row.source: row.target for row in result} == pytest.approx(expected)
    assert dict(sampled_sizes) == pytest.approx(expected, abs=10)
    assert 2510 < sampled_sizes.total() <= 2520
    assert {row.repeats for row in result if row.source is None} == {1, 2}


def test_schedule_is_ordered_by_virtual_finish_time(mix):
    targets = dict(mix.documents.select("source", "target").collect())
    scheduled_sizes = defaultdict(int)
    position = 0
    finish_times = []
    for entry in sorted(mix.schedule.collect(), key=lambda entry: entry.position):
        assert entry.position == position
        position += entry.size
        scheduled_sizes[entry.source] += entry.size
        finish_times.append(scheduled_sizes[entry.source] / targets[entry.source])
    assert finish_times == sorted(finish_times)


def reference_schedule(mix, budget, epochs):
    """Schedule documents sequentially from shuffled per-source queues, earliest virtual finish time first."""
    queues, scheduled_sizes, schedule = defaultdict(list), Counter(), []
    for row in (
        mix.documents.where("size > 0 AND target > 0")
        .orderBy("source", xxhash64(lit(0), "key"))
        .collect()
    ):
        queues[row.source].append(row)
    queues = {source: deque(queue * epochs) for source, queue in queues.items()}
    while heads := [queue[0] for queue in queues.values() if queue]:
        head = min(
            heads,
            key=lambda row: (scheduled_sizes[row.source] + row.size)
            / Fraction(row.target),
        )
        if scheduled_sizes.total() + head.size > budget:
            break
        schedule.append((scheduled_sizes.total(), queues[head.source].popleft().doc_id))
        scheduled_sizes[head.source] += head.size
    return schedule


def test_schedule_matches_sequential_reference(mix):
    assert sorted(
        mix.schedule.select("position", "doc_id").collect()
    ) == reference_schedule(mix, 2520, 2)


def test_breaks_ties_by_source_and_does_not_split_long_documents(spark):
    docs = documents(
        spark, [(n, "word " * 300_000, source) for n, source in enumerate("bcabac")]
    )
    tied_mix = mix_sources(docs, assign_cyclic_weights(docs, [1]), 0.7, 1)
    assert [
        tuple(row)
        for row in tied_mix.schedule.orderBy("position")
        .select("source", "size")
        .collect()
    ] == [(source, 300_000) for source in "abca"]


def test_apply_replicates_documents_by_repeat_count(spark, rows, mix):
    expected = Counter()
    for row in mix.documents.collect():
        expected[row.doc_id] += row.repeats
    assert (
        Counter(row.doc_id for row in mix.apply(documents(spark, rows)).collect())
        == expected
    )


@pytest.mark.usefixtures("no_broadcast")
def test_mix_is_independent_of_partitioning_and_uses_no_python_udfs(
    spark, configure, rows, mix
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs = documents(spark, rows[::-1]).repartition(5)
    repartitioned_mix = mix_sources(
        docs, make_df(spark, WEIGHTS, "source string, weight double"), 0.6, 2
    )
    assert bag(repartitioned_mix.documents) == bag(mix.documents)
    assert not any(
        keyword in get_physical_plan(repartitioned_mix.documents)
        for keyword in ("Python", "Arrow", "SinglePartition")
    )


def test_cyclic_weights_follow_code_point_order_with_nulls_last(spark):
    docs = documents(
        spark,
        [(1, "a", source) for source in (None, "\U0001f600", "\uff5e", "a", "B", "B")],
    )
    assert dict(assign_cyclic_weights(docs, (3, 1, 2)).collect()) == {
        "B": 3,
        "a": 1,
        "\uff5e": 2,
        "\U0001f600": 3,
        None: 1,
    }


def test_job_matches_reference_sql_and_approximates_targets(spark, medium_dir):
    result = jobs.mix_sources(spark, medium_dir).toArrow()
    expected = run_sql(jobs_sql.MIX_TARGETS, medium_dir)
    assert_same_table(result.select(expected.column_names), expected)
    for _, group in result.to_pandas().groupby("source"):
        assert abs(group.taken.sum() - group.target.iloc[0]) <= group["size"].max()
        assert (group.taken <= 2 * group["size"]).all()
