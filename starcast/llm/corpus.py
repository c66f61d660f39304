"""Helpers for reading corpus tables and joining per-document decisions back to the documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    any_value,
    array_repeat,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    make_valid_utf8,
    mode,
    struct,
    xxhash64,
)

from starcast.llm.bloom import split_by_bloom_filter
from starcast.storage.scratch import discard, materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``pages``, ``embeddings`` or ``conversations`` from ``<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    """Return a string column that Python can always decode: nulls become empty and invalid UTF-8 is replaced."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def document_key(*content_cols: str) -> Column:
    """Build a join key from ``doc_id`` and a hash of ``content_cols``.

    The key is never null and distinguishes rows even if their ids are null or duplicated. This lets
    narrow decision tables be joined back to the documents without including the text.
    """
    content_hash = xxhash64(*content_cols, *(isnull(name) for name in content_cols))
    return struct(col("doc_id"), content_hash.alias("content"))


def merge_by_key(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Full outer join on ``key``, returning one row per key; rows of an input that share a key are treated as duplicates.

    A single aggregation both deduplicates and joins, so each text is shuffled only once.
    """
    union_df = left_df.unionByName(right_df, allowMissingColumns=True)
    return union_df.groupBy("key").agg(
        *(any_value(name, True).alias(name) for name in union_df.drop("key").columns)
    )


def replicate_documents(
    docs: DataFrame, key: Column, decisions_df: DataFrame
) -> DataFrame:
    """Emit each document the number of times given in ``decisions_df``; rows with the same key count as one document.

    ``decisions_df`` has one row per ``key``, with its row count in ``docs`` (``copies``) and its target count
    (``repeats``). Unique rows with the most common ``repeats`` value need no join, so they skip the shuffle.
    """
    materialized_df = materialize(decisions_df)
    default_repeats = (
        materialized_df.filter("copies = 1")
        .agg(mode("repeats", deterministic=True))
        .first()[0]
        or 0
    )
    overrides_df = materialize(
        materialized_df.filter(f"copies > 1 OR repeats != {default_repeats:d}").select(
            "key", "repeats"
        )
    )
    discard(materialized_df)

    candidates_df, unmatched_df = split_by_bloom_filter(
        docs.select(key.alias("key"), *DOCUMENT_COLUMNS), overrides_df, "key"
    )
    merged_df = merge_by_key(
        candidates_df.select("key", struct(*DOCUMENT_COLUMNS).alias("row")),
        overrides_df,
    )
    joined_df = merged_df.filter("row IS NOT NULL").select("row.*", "repeats")
    with_repeats_df = joined_df.unionByName(
        unmatched_df, allowMissingColumns=True
    ).fillna({"repeats": default_repeats})
    explode_repeats = explode(array_repeat(lit(True), col("repeats").cast("int")))
    return with_repeats_df.select(*DOCUMENT_COLUMNS, explode_repeats).select(
        *DOCUMENT_COLUMNS
    )
