"""Key salting to mitigate data skew by spreading the rows of a hot key over many tasks."""

import math
from collections import defaultdict
from functools import lru_cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, expr, xxhash64

from starcast.operators.partitions import get_shuffle_partitions
from starcast.sources.tables import ID_COLUMNS

HOT_KEY_SAMPLE = 0.01
# A key with fewer sampled rows than this is too small to cause skew, regardless of its share.
MIN_SAMPLED_ROWS = 4
# Limit each salted key to a quarter of the average partition size, since several may hash to one partition.
SALTS_PER_FAIR_SHARE = 4


class Salt(NamedTuple):
    """A row's salt, and the array of all possible salts for its key. Keys that are not hot only get salt 0."""

    of_row: Column
    all_of_key: Column


@lru_cache(maxsize=16)
def salt_for(rows: DataFrame, key: str, *identity: str) -> Salt:
    """Build salt expressions for keys larger than the average partition, with salt counts proportional to key size.

    Key frequencies are estimated from a sample, which affects only load balancing, never results.
    The salt is a hash of the ``identity`` columns (by default, those that identify a rating), so
    unlike a random salt it is deterministic across task retries. The hash also includes the input
    partition id to spread duplicate rows, so evaluate it on ``rows`` before any other shuffle.
    """
    identity = identity or [
        name for name in (*ID_COLUMNS, "ts") if name in rows.columns
    ]
    key_hash = _key_hash_sql(rows, key)
    hot_keys = _find_hot_keys(rows, key, get_shuffle_partitions(rows.sparkSession))
    when_clauses = [
        f"WHEN {key_hash} IN ({', '.join(hashes)}) THEN {n_salts}L"
        for n_salts, hashes in hot_keys.items()
    ]
    n_salts_sql = f"CASE {' '.join(when_clauses)} ELSE 1L END" if when_clauses else "1L"
    return Salt(
        of_row=expr(
            f"pmod(xxhash64({', '.join(['spark_partition_id()', *identity])}), {n_salts_sql})"
        ),
        all_of_key=expr(f"sequence(0L, {n_salts_sql} - 1)"),
    )


def build_hot_key_predicate(rows: DataFrame, key: str, n_partitions: int) -> str | None:
    """Return a SQL predicate matching keys with more than ``1 / n_partitions`` of the rows, or None if there are none."""
    hashes = [
        key_hash
        for hash_group in _find_hot_keys(rows, key, n_partitions).values()
        for key_hash in hash_group
    ]
    return f"{_key_hash_sql(rows, key)} IN ({', '.join(hashes)})" if hashes else None


def _key_hash_sql(rows: DataFrame, key: str) -> str:
    # Equal numbers of different widths hash differently, so cast the other side's join key to the same type.
    return f"xxhash64(try_cast({key} AS {dict(rows.dtypes)[key]}))"


def _find_hot_keys(
    rows: DataFrame, key: str, n_partitions: int
) -> dict[int, list[str]]:
    """Return hot key hashes grouped by salt count, a power of two. There are fewer hot keys than partitions."""
    sampled = (
        rows.select(key)
        .sample(HOT_KEY_SAMPLE, seed=0)
        .select(xxhash64(key).alias("hash"))
    )
    counts = dict(
        sampled.rollup("hash")
        .count()
        .orderBy(desc("count"))
        .limit(n_partitions + 1)
        .collect()
    )
    avg_partition_rows = counts.pop(None, 0) / n_partitions
    hashes_by_salt_count = defaultdict(list)
    for key_hash, count in counts.items():
        if count > avg_partition_rows and count >= MIN_SAMPLED_ROWS:
            hashes_by_salt_count[
                2
                ** math.ceil(
                    math.log2(SALTS_PER_FAIR_SHARE * count / avg_partition_rows)
                )
            ].append(f"{key_hash}L")
    return hashes_by_salt_count
