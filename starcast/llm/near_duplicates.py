"""Near-duplicate document clustering with Order MinHash and banded alignment.

Two texts share an edge if they fall in the same LSH bucket and pass the alignment check. A cluster
(class) is a connected component of that graph. Buckets are neither capped nor expanded into all pairs:

1. Exact duplicates are collapsed into one node.
2. Each bucket member is aligned only with the bucket's leader, its most central member. This resolves
   buckets of size two and connects a large group of duplicates at linear cost.
3. In buckets that still span several components, a text remains a candidate only if enough of its words
   are near shingles found in other components. This exact bound prunes texts that only share a passage.
   Steps 2 and 3 repeat as long as they at least halve the number of members in large buckets.
4. The remaining texts are compared in tiles of bounded size, which emit only edges that merge components.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from starcast.llm.bloom import split_by_bloom_filter
from starcast.llm.components import connected_components, relabel
from starcast.llm.corpus import (
    document_key,
    merge_by_key,
    replicate_documents,
    text_or_empty,
)
from starcast.llm.order_minhash import OrderMinHash, labelled
from starcast.llm.words import lengths_to_offsets, iter_text_slices
from starcast.operators.ranking import top_k_per_group
from starcast.operators.skew import salt_for
from starcast.storage.scratch import discard, materialize

# A bucket's texts are partitioned into blocks of about this size; short texts count as MIN_TEXT_BYTES.
BLOCK_BYTES = 2**20
MIN_TEXT_BYTES = 2048
# A bucket is large if it has more than this many members outside its largest component.
LARGE_BUCKET_THRESHOLD = 256
# A shingle is frequent if it has at least this many occurrences.
FREQUENCY_THRESHOLD = 64

_MEMBER_COLUMNS = ("bucket", "node", "component", "length", "centrality")
_SKETCH_TYPE = pa.struct(
    [
        ("fingerprint", pa.binary()),
        ("length", pa.int32()),
        ("buckets", pa.list_(pa.int64())),
    ]
)


def near_duplicate_classes(
    docs: DataFrame,
    sketch: OrderMinHash = OrderMinHash(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``is_kept`` and ``key`` for each row of ``docs`` (``doc_id``, ``text``).

    ``class_id`` is the smallest id in the cluster (nulls last), and that document is the one kept.
    Matching ignores case and whitespace differences. Null, empty and blank texts are duplicates of one
    another, and texts shorter than a shingle match only if they are equal. Long texts are sketched and
    aligned without truncation. Duplicate rows get identical results, extra columns are ignored
    regardless of their names, and empty input produces no rows.
    """
    keyed_docs = docs.select(
        document_key("text").alias("key"), text_or_empty().alias("text")
    )
    sketches = materialize(_compute_sketches(keyed_docs, sketch))
    sketch_aggs = (first(name).alias(name) for name in ("length", "buckets"))
    deduplicated = sketches.groupBy("fingerprint").agg(_min_key(), *sketch_aggs)
    # Hashing a single bigint is one-to-one, so node ids stay unique.
    nodes = materialize(
        deduplicated.withColumn("node", xxhash64(monotonically_increasing_id()))
    )

    clustered = nodes.select("fingerprint", "key", "node")
    mappings = _find_components(nodes, keyed_docs, sketch, block_bytes)
    for components in mappings:
        clustered = relabel(clustered, "node", components)
    clustered = materialize(clustered)
    discard(nodes, *mappings)

    representatives = materialize(
        clustered.groupBy("node").agg(_min_key()).toDF("node", "keeper")
    )
    assignments = sketches.join(
        clustered.drop("key").join(representatives, "node"), "fingerprint"
    )
    return assignments.selectExpr(
        "key.doc_id", "keeper.doc_id AS class_id", "key = keeper AS is_kept", "key"
    )


def drop_near_duplicates(
    docs: DataFrame, sketch: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return the document columns of exactly one row per cluster found by ``near_duplicate_classes``."""
    per_key = near_duplicate_classes(docs, sketch).groupBy("key")
    repeat_counts = per_key.agg(
        expr("count(*) AS copies"), expr("int(bool_or(is_kept)) AS repeats")
    )
    return replicate_documents(docs, document_key("text"), repeat_counts)


def _min_key() -> Column:
    return expr("min(struct(key.doc_id IS NULL, key)).key AS key")


def _compute_sketches(keyed_docs: DataFrame, sketch: OrderMinHash) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sketches = [
                (
                    xxhash.xxh3_128_digest(words),
                    len(words),
                    sketch.buckets(sketch.shingles(words)),
                )
                for words in sketch.words(batch["text"])
            ]
            yield pa.RecordBatch.from_struct_array(
                pa.array(sketches, _SKETCH_TYPE)
            ).append_column("key", batch["key"])

    return keyed_docs.mapInArrow(
        sketch_batches, from_arrow_type(_SKETCH_TYPE).add(keyed_docs.schema["key"])
    )


def _find_components(
    nodes: DataFrame, keyed_docs: DataFrame, sketch: OrderMinHash, block_bytes: int
) -> list[DataFrame]:
    """Return materialized mappings that, applied in order, relabel each node with its component."""
    members = _get_bucket_members(nodes)
    candidates = materialize(
        nodes.select("node", "key").join(members.select("node").distinct(), "node")
    )
    prefiltered, _ = split_by_bloom_filter(keyed_docs, candidates, "key")
    texts = materialize(
        merge_by_key(prefiltered, candidates).select("node", "text").dropna()
    )
    discard(candidates)

    mappings = []
    prev_n_in_large = math.inf
    is_shrinking = True
    while is_shrinking:
        components, members, texts = _merge_with_leaders(members, texts, sketch)
        mappings.append(components)
        n_members, n_in_large = members.selectExpr(
            "count(*)", f"count_if(outsiders > {LARGE_BUCKET_THRESHOLD})"
        ).collect()[0]
        is_shrinking = 0 < n_in_large <= prev_n_in_large / 2
        prev_n_in_large = n_in_large
    if n_members:
        mappings.append(
            connected_components(_tile_links(members, texts, sketch, block_bytes))
        )
    discard(members, texts)
    return mappings


def _get_bucket_members(nodes: DataFrame) -> DataFrame:
    """Materialize ``_MEMBER_COLUMNS`` for multi-node buckets; ``centrality`` is the total size of a node's buckets."""
    entries = nodes.selectExpr("explode(buckets) AS bucket", "node", "length")
    bucket_sizes = materialize(entries.groupBy("bucket").count().where("count > 1"))
    new_columns = {
        "component": col("node"),
        "centrality": F.sum("count").over(Window.partitionBy("node")),
    }
    prefiltered, _ = split_by_bloom_filter(entries, bucket_sizes, "bucket")
    members = materialize(
        prefiltered.join(bucket_sizes, "bucket")
        .withColumns(new_columns)
        .select(*_MEMBER_COLUMNS)
    )
    discard(bucket_sizes)
    return members


def _merge_with_leaders(
    members: DataFrame, texts: DataFrame, sketch: OrderMinHash
) -> tuple[DataFrame, ...]:
    """Run steps 2 and 3; return the merged components and the remaining members and texts, which replace the inputs."""
    most_central = expr(
        "max(struct(centrality, struct(node, component) AS leader)).leader AS leader"
    )
    leaders = materialize(members.groupBy("bucket").agg(most_central))
    followers = materialize(
        members.join(leaders, "bucket").where("node != leader.node")
    )
    components = connected_components(_link_to_leaders(followers, texts, sketch))

    unresolved = _filter_multi_component_buckets(
        relabel(followers, "component", components)
    )
    candidate_texts = _filter_candidate_texts(unresolved, texts, sketch)
    candidates = unresolved.join(candidate_texts.drop("text"), "node")
    remaining = _filter_multi_component_buckets(
        candidates.where(
            col("crossing") >= sketch.least_matches(expr("length + shortest"))
        )
    )
    discard(members, texts, leaders, followers, unresolved)
    return components, remaining, candidate_texts


def _link_to_leaders(
    followers: DataFrame, texts: DataFrame, sketch: OrderMinHash
) -> DataFrame:
    """Return an edge between two components wherever a member's text is similar to its ``leader``'s.

    A member has at most one leader per hash table, but a leader can have any number of followers. Hot
    leader keys are salted to spread the alignment work across tasks.
    """

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in iter_text_slices(batch["leading_text"])
        ):
            encoded_leaders = chunk["leading_text"].dictionary_encode()
            dictionary_words = list(sketch.words(encoded_leaders.dictionary))
            leader_words = (
                dictionary_words[index] for index in encoded_leaders.indices.to_pylist()
            )
            is_similar = map(
                sketch.are_similar, sketch.words(chunk["text"]), leader_words
            )
            yield chunk.select(["one", "other"]).filter(
                pa.array(is_similar, pa.bool_())
            )

    pair_exprs = (
        "node",
        "leader.node AS leader",
        "component AS one",
        "leader.component AS other",
    )
    pairs = materialize(
        followers.where("component != leader.component")
        .selectExpr(*pair_exprs)
        .distinct()
    )
    salt = salt_for(pairs, "leader", "node")
    follower_texts = pairs.withColumn("salt", salt.of_row).join(
        texts.select("node", "text"), "node"
    )
    leaders = materialize(pairs.selectExpr("leader AS node").distinct())
    leader_texts = texts.join(leaders, "node").selectExpr(
        "node AS leader", "text AS leading_text"
    )
    joined = follower_texts.join(
        leader_texts.withColumn("salt", explode(salt.all_of_key)).hint("merge"),
        ["leader", "salt"],
    )
    return joined.mapInArrow(verify_pairs, "one long, other long")


def _filter_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Materialize the members of buckets that span more than one component.

    Adds the bucket's ``largest`` component, its member count outside that component (``outsiders``)
    and its ``shortest`` text length.
    """
    sizes = members.groupBy("bucket", "component").agg(
        count("*").alias("size"), F.min("length").alias("length")
    )
    bucket_stats = sizes.groupBy("bucket").agg(
        expr("max(struct(size, component)).component AS largest"),
        expr("sum(size) - max(size) AS outsiders"),
        expr("min(length) AS shortest"),
    )
    buckets = materialize(bucket_stats.where("outsiders > 0"))
    unresolved = materialize(members.select(*_MEMBER_COLUMNS).join(buckets, "bucket"))
    discard(buckets)
    return unresolved


def _filter_candidate_texts(
    members: DataFrame, texts: DataFrame, sketch: OrderMinHash
) -> DataFrame:
    """Materialize the member texts with enough ``crossing`` words, i.e. words near a non-private shingle.

    A shingle is private if it occurs in only one component. Frequent shingles are assumed to be shared,
    without checking their remaining occurrences. This only loosens the bound and avoids skew from hot shingles.
    """

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in iter_text_slices(batch["text"])
        ):
            shingles = [
                sketch.shingles(words).view(np.int64)
                for words in sketch.words(chunk["text"])
            ]
            yield chunk.drop_columns("text").append_column(
                "shingles", pa.array(shingles)
            )

    @arrow_udf("long")
    def count_crossing_words(
        private_positions: pa.Array, lengths: pa.Array
    ) -> pa.Array:
        def count_for_text(positions: np.ndarray, n_words: int) -> int:
            return sketch.seeded(
                np.delete(
                    np.arange(max(n_words - sketch.shingle_words, 0) + 1), positions
                ),
                n_words,
            )

        return pa.array(
            map(
                count_for_text,
                private_positions.to_numpy(zero_copy_only=False),
                lengths.to_numpy(),
            ),
            pa.int64(),
        )

    texts = texts.select("node", "text")
    nodes = materialize(members.select("node", "component", "length").distinct())
    shingled = texts.join(nodes, "node").mapInArrow(
        shingle_batches, f"{nodes.schema.toDDL()}, shingles array<long>"
    )
    occurrences = shingled.select(
        "node", "component", posexplode("shingles").alias("at", "shingle")
    )
    window = Window.partitionBy("shingle")
    in_one_component = F.min("component").over(window) == F.max("component").over(
        window
    )
    capped = top_k_per_group(occurrences, "shingle", ["node"], FREQUENCY_THRESHOLD)
    private_shingles = capped.withColumn(
        "stays", in_one_component & (F.max("place").over(window) < FREQUENCY_THRESHOLD)
    ).where("stays")

    per_node = nodes.unionByName(
        private_shingles.select("node", "at"), allowMissingColumns=True
    ).groupBy("node")
    node_stats = per_node.agg(
        F.max("length").alias("length"), collect_list("at").alias("private")
    )
    crossing_counts = materialize(
        node_stats.withColumn(
            "crossing", count_crossing_words("private", "length")
        ).drop("private")
    )
    # In the best case, the matching text consists of only the crossing words.
    candidates = crossing_counts.where(
        col("crossing") >= sketch.least_matches(expr("length + crossing"))
    ).drop("length")
    candidate_texts = materialize(texts.join(candidates, "node"))
    discard(nodes, crossing_counts)
    return candidate_texts


def _tile_links(
    members: DataFrame, texts: DataFrame, sketch: OrderMinHash, block_bytes: int
) -> DataFrame:
    """Return edges between the components of each bucket, comparing one pair of blocks (a tile) at a time.

    The largest component gets its own (inner) blocks, which need not be compared with each other. They
    are numbered after the other (outer) blocks, and tile (low, high) exists for every outer block ``low``.
    """
    size = greatest(octet_length("text"), lit(MIN_TEXT_BYTES)).alias("size")
    member_sizes = members.join(texts.select("node", size), "node")
    block_counts = member_sizes.groupBy("bucket").agg(
        expr(
            f"ceil(sum(size) FILTER (WHERE component != largest) / {block_bytes:d}) AS outer_blocks"
        ),
        expr(
            f"ceil(sum(size) FILTER (WHERE component = largest) / {block_bytes:d}) AS inner_blocks"
        ),
    )
    block = expr(
        "if(component = largest, outer_blocks + pmod(node, inner_blocks), pmod(node, outer_blocks))"
    )
    other_block = expr(
        "explode(sequence(0L, outer_blocks + if(component = largest, 0, inner_blocks) - 1))"
    )
    with_blocks = (
        members.join(materialize(block_counts), "bucket")
        .join(texts, "node")
        .withColumn("block", block)
    )
    tile_key = (
        "bucket",
        "least(block, partner) AS low",
        "greatest(block, partner) AS high",
    )
    tiles = with_blocks.withColumn("partner", other_block).selectExpr(
        *tile_key, "block", "node", "component", "text"
    )

    def find_edges(tile: pa.Table) -> pa.Table:
        return _link_tile(
            tile.sort_by([("block", "ascending"), ("node", "ascending")]), sketch
        )

    return tiles.groupBy("bucket", "low", "high").applyInArrow(
        find_edges, "one long, other long"
    )


def _link_tile(tile: pa.Table, sketch: OrderMinHash) -> pa.Table:
    """Return edges between similar low- and high-block texts, skipping connected pairs and those with little overlap."""
    texts = list(sketch.words(tile["text"].combine_chunks()))
    lengths = np.array(list(map(len, texts)))
    offsets = lengths_to_offsets(lengths)
    vocab, word_ids = np.unique(
        np.concatenate(list(map(labelled, texts))), return_inverse=True
    )
    blocks = tile["block"].to_numpy()
    components = tile["component"].to_numpy().copy()
    is_pending = blocks == tile["high"][0].as_py()

    edges = []
    for row in np.flatnonzero(blocks == tile["low"][0].as_py()):
        is_pending[row] = False
        word_mask = np.zeros(len(vocab), np.int32)
        word_mask[word_ids[offsets[row] : offsets[row + 1]]] = 1
        overlaps = np.add.reduceat(word_mask[word_ids], offsets[:-1])
        has_min_overlap = overlaps >= sketch.least_matches(lengths + lengths[row])
        for other in np.flatnonzero(
            is_pending & has_min_overlap & (components != components[row])
        ):
            if components[other] != components[row] and sketch.are_similar(
                texts[row], texts[other]
            ):
                edges.append((components[row], components[other]))
                components[components == components[other]] = components[row]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["one", "other"])
