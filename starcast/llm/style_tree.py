"""Main text extraction from web pages using site style trees (after Yi, Liu and Li 2003).

The DOMs of a host are merged by assigning each element a node id: a hash of the host and of the
element's path of tags and styles. Building the tree is therefore a plain aggregation, even for the
largest site. A node's importance measures how much it varies between pages:

- presentation importance is the entropy of the layouts of its children;
- content importance is one minus the entropy of each text block's distribution over the
  pages, averaged with block length as the weight.

Both use logarithms to base m, the number of pages containing the node, and both equal
1 - mean(log(pages with the same layout or block)) / log(m). ``pruning`` then prunes each page's DOM.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StringType, StructField, StructType

from starcast.llm.corpus import text_or_empty
from starcast.llm.dom import FLOW_TAGS, Page, parse_page
from starcast.llm.pruning import prune_to_main_text
from starcast.llm.urls import url_host
from starcast.operators.sizes import fits_broadcast
from starcast.operators.skew import salt_for
from starcast.storage.scratch import discard, materialize

IMPORTANCE_THRESHOLD = 0.5
PAGES_PER_BATCH = 200
# Digits in these elements are always treated as data, regardless of the surrounding text.
DATA_TAGS = frozenset("td th li dd".split())

# A feature is either a child layout (chars = 0) or a text block. Its hash is only compared within the same node.
_OCCURRENCE_TYPE = pa.struct(
    [("node", pa.int64()), ("feature", pa.int32()), ("chars", pa.int32())]
)
_PAGE_FEATURES_TYPE = pa.struct(
    [
        ("fingerprint", pa.int64()),
        ("template", pa.int64()),
        ("sightings", pa.list_(_OCCURRENCE_TYPE)),
    ]
)
_PAGE_TYPE = pa.struct(
    (name, pa.list_(pa.string() if name in ("tags", "styles", "texts") else pa.int32()))
    for name in Page._fields
)
_PARSED_PAGE_TYPE = pa.struct(
    [("template", pa.int64()), ("nodes", pa.list_(pa.int64())), ("page", _PAGE_TYPE)]
)


def extract_main_text(
    pages: DataFrame, threshold: float = IMPORTANCE_THRESHOLD
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` of each row with ``page_id``, ``url`` and ``html``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    in page order with a blank line. Subtrees with importance below ``threshold`` are pruned. A node
    that occurs on only one page has full importance, so it can only be pruned based on its markup.
    If two articles have equal weight, the first is selected.

    Null or empty HTML, or a page with only boilerplate, yields an empty text. Each page without a host
    is treated as a separate site. Duplicate pages count once in the site's tree, but every input row
    produces an output row, even with a null id. Page length and depth are not limited. Other columns
    are ignored regardless of name, and empty input returns no rows.
    """
    input_df = pages.select("page_id", "url", *_host_and_html())
    page_features_df = materialize(extract_page_features(pages))
    importance_df = _compute_template_importance(page_features_df)

    # Re-parsing is cheaper than storing every page's text until the trees are built.
    key_fields = input_df.select("page_id", "url").schema.fields
    parsed_df = input_df.mapInArrow(
        _parse_batches,
        StructType(
            [*key_fields, StructField("parsed", from_arrow_type(_PARSED_PAGE_TYPE))]
        ),
    )
    keyed_df = parsed_df.withColumn("template", col("parsed.template"))
    if fits_broadcast(importance_df):
        scored_df = keyed_df.join(broadcast(importance_df), "template", "left")
    else:
        salt = salt_for(page_features_df, "template", "page_id", "url")
        salted_importance_df = importance_df.withColumn(
            "salt", explode(salt.all_of_key)
        ).hint("merge")
        scored_df = keyed_df.withColumn("salt", salt.of_row).join(
            salted_importance_df, ["template", "salt"], "left"
        )
    discard(page_features_df)
    return scored_df.mapInArrow(
        partial(_prune_batches, threshold),
        StructType([*key_fields, StructField("text", StringType())]),
    )


def extract_page_features(pages: DataFrame) -> DataFrame:
    """Return the ``fingerprint``, ``template`` and feature occurrences (``sightings``) for each ``url`` and ``html``."""
    return pages.select(*_host_and_html()).mapInArrow(
        _extract_batch_features, from_arrow_type(_PAGE_FEATURES_TYPE)
    )


def compute_node_importance(page_features_df: DataFrame) -> DataFrame:
    """Return the ``presentation`` and ``content`` importance of each ``node`` found on multiple distinct pages."""
    deduplicated_df = page_features_df.dropDuplicates(["fingerprint"])
    occurrences_df = deduplicated_df.select(inline("sightings")).withColumn(
        "is_text", col("chars") > 0
    )
    by_feature = occurrences_df.groupBy("node", "feature", "is_text")
    feature_counts_df = by_feature.agg(
        count("*").alias("pages"), F.sum("chars").alias("chars")
    )
    node_stats_df = feature_counts_df.groupBy("node").agg(
        expr("sum(pages) FILTER (WHERE NOT is_text) AS pages"),
        expr("sum(pages * ln(pages)) FILTER (WHERE NOT is_text) AS layout_repetition"),
        expr("try_divide(sum(chars * ln(pages)), sum(chars)) AS text_repetition"),
    )
    return node_stats_df.where("pages > 1").selectExpr(
        "node",
        "round(1 - layout_repetition / pages / ln(pages), 6) AS presentation",
        "round(1 - coalesce(text_repetition, 0) / ln(pages), 6) AS content",
    )


def _host_and_html() -> tuple[Column, Column]:
    return url_host(text_or_empty("url")).alias("host"), text_or_empty("html").alias(
        "html"
    )


def _compute_template_importance(page_features_df: DataFrame) -> DataFrame:
    """Materialize the node ``scores`` for each ``template``, where a template is a page's set of nodes."""
    importance_df = materialize(compute_node_importance(page_features_df))
    template_nodes_df = page_features_df.select(
        "template", explode(array_distinct("sightings.node")).alias("node")
    ).distinct()
    scores = collect_list(struct(*importance_df.columns)).alias("scores")
    template_scores_df = materialize(
        template_nodes_df.join(importance_df, "node").groupBy("template").agg(scores)
    )
    discard(importance_df)
    return template_scores_df


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into smaller ones, because a parsed page takes many times the memory of its HTML."""
    return (
        batch.slice(start, PAGES_PER_BATCH)
        for batch in batches
        for start in range(0, len(batch), PAGES_PER_BATCH)
    )


def _iter_parsed_pages(batch: pa.RecordBatch) -> Iterator[tuple[int, list[int], Page]]:
    """Parse each page and yield its template hash, the node id of each element, and the parsed page."""
    for host, html in zip(
        batch["host"].to_pylist(), batch["html"].to_pylist(), strict=True
    ):
        page = parse_page(html)
        node_ids = _assign_node_ids(page, root=_hash(host or html))
        yield _hash(repr(sorted(set(node_ids)))), node_ids, page


def _assign_node_ids(page: Page, root: int) -> list[int]:
    """Return the id of each element's node in the site style tree.

    Paragraphs and list items with the same tag and style share a node. A container is identified by its position in
    its parent's sequence of containers, so pages with different layouts are counted separately below that point.
    """
    labels = [
        f"{tag} {_strip_digits(style)}"
        for tag, style in zip(page.tags, page.styles, strict=True)
    ]
    containers_by_parent = defaultdict(list)
    for element, (parent, tag) in enumerate(
        zip(page.parents[1:], page.tags[1:], strict=True), 1
    ):
        if tag not in FLOW_TAGS or tag == "tr":
            containers_by_parent[parent].append(element)
    for containers in containers_by_parent.values():
        layout_hash = _hash(" ".join(labels[element] for element in containers))
        for position, element in enumerate(containers):
            labels[element] = f"{layout_hash} {position}"

    node_ids = [root]
    for parent, label in zip(page.parents[1:], labels[1:], strict=True):
        node_ids.append(_hash(f"{node_ids[parent]} {label}"))
    return node_ids


def _extract_batch_features(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in _split_batches(batches):
        features = (
            (template, _get_feature_occurrences(node_ids, page))
            for template, node_ids, page in _iter_parsed_pages(batch)
        )
        rows = [
            (_hash(repr(occurrences)), template, occurrences)
            for template, occurrences in features
        ]
        yield pa.RecordBatch.from_struct_array(pa.array(rows, _PAGE_FEATURES_TYPE))


def _get_feature_occurrences(
    node_ids: list[int], page: Page
) -> list[tuple[int, int, int]]:
    children = {node_id: [] for node_id in node_ids}
    for parent, node_id in zip(page.parents[1:], node_ids[1:], strict=True):
        children[node_ids[parent]].append(node_id)
    block_lengths = {
        (
            node_ids[element],
            _hash(_comparison_key(text, page.tags[element])) >> 32,
        ): len(text)
        for element, text in zip(page.owners, page.texts, strict=True)
    }
    layouts = [
        (node_id, _hash(repr(layout)) >> 32, 0) for node_id, layout in children.items()
    ]
    return layouts + [
        (*block_key, length) for block_key, length in block_lengths.items()
    ]


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _split_batches(batches):
        yield batch.select(["page_id", "url"]).append_column(
            "parsed", pa.array(_iter_parsed_pages(batch), _PARSED_PAGE_TYPE)
        )


def _prune_batches(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def prune_page(parsed: dict, scores: list[dict] | None) -> str:
        scores_by_node = {
            score["node"]: (score["presentation"], score["content"])
            for score in scores or ()
        }
        page = Page(
            **{name: values.tolist() for name, values in parsed["page"].items()}
        )
        return prune_to_main_text(
            page,
            [
                scores_by_node.get(node_id, (1.0, 1.0))
                for node_id in parsed["nodes"].tolist()
            ],
            threshold,
        )

    for batch in _split_batches(batches):
        texts = map(
            prune_page,
            batch["parsed"].to_numpy(zero_copy_only=False),
            batch["scores"].to_pylist(),
        )
        yield batch.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )


def _comparison_key(text: str, tag: str) -> bytes:
    """Return a block's text without digits, unless it is in a data tag or at least a third of its bytes are digits."""
    full_text = text.encode()
    without_digits = _strip_digits(text)
    return (
        full_text
        if tag in DATA_TAGS or 3 * len(without_digits) <= 2 * len(full_text)
        else without_digits
    )


def _strip_digits(text: str) -> bytes:
    """Remove digits so that dates, counters and numbered ids do not make a template differ on every page."""
    return text.encode().translate(None, b"0123456789")


def _hash(value: str | bytes) -> int:
    return xxhash.xxh3_64_intdigest(value) - 2**63
