"""Shared vector search utilities: input validation, deduplication and top-k selection."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, forall, isnotnull, lit

from starcast.operators.ranking import top_k_per_group
from starcast.storage.merge_table import merge_by_max


def is_finite(number: Column) -> Column:
    """Return a boolean column that is false for null, NaN and infinite values."""
    return coalesce(F.abs(number.cast("double")) < math.inf, lit(False))


def filter_valid_vectors(df: DataFrame, element_type: str) -> DataFrame:
    """Select ``vec_id`` and ``embedding`` from rows with a non-null id and only finite components.

    Valid rows that share an id are deduplicated by keeping the maximum vector.
    """
    valid_df = df.filter(isnotnull("vec_id") & forall("embedding", is_finite))
    typed_df = valid_df.select(
        col("vec_id").cast("long"), col("embedding").cast(f"array<{element_type}>")
    )
    return deduplicate_by_id(typed_df, df)


def deduplicate_by_id(df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Keep the maximum row per ``vec_id``. If ``source_df`` has no duplicate ids, only the ids are shuffled."""
    if (
        source_df.groupBy(col("vec_id").cast("long"))
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        return df
    return merge_by_max(*df.drop("vec_id").columns)(df.groupBy("vec_id"))


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix with one row per list."""
    values = pc.list_flatten(vectors).to_numpy()
    return values.reshape(len(vectors), len(values) // len(vectors))


def merge_top_k(matches_df: DataFrame, k: int) -> DataFrame:
    """Merge per-tile matches into the top ``k`` per query, as ``query_id``, ``rank``, ``vec_id`` and ``score``."""
    top_k_df = top_k_per_group(matches_df, "query_id", [desc("score"), "vec_id"], k)
    return top_k_df.selectExpr("query_id", "place AS rank", "vec_id", "score")


def top_k_indices(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores in descending order, breaking ties by ascending id."""
    indices = (
        np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        if len(scores) > k
        else np.arange(len(scores))
    )
    return indices[np.lexsort((ids[indices], -scores[indices]))[:k]]
