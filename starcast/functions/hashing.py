"""Deterministic pseudo-random ordering of ratings using a seeded hash.

A rating's position depends only on the seed, ``user_id``, ``movie_id`` and ``ts``. Samples are
therefore reproducible across clusters, row orders, task retries and SQL engines.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

POSITIONS = 2**32


def _digest(seed: int) -> str:
    return f"md5(concat_ws('|', '{seed:d}', string(user_id), string(movie_id), string(ts)))"


def seeded_digest(seed: int) -> Column:
    """Return the hex MD5 of ``seed|user_id|movie_id|ts``, used as the sort key."""
    return expr(_digest(seed))


def seeded_position(seed: int) -> Column:
    """Return the digest's first eight hex digits as an integer in ``[0, POSITIONS)``."""
    return expr(digest_position_sql(_digest(seed)))


def digest_position_sql(digest: str) -> str:
    """Return a SQL expression that converts a precomputed digest to its position."""
    return f"CAST(conv(substring({digest}, 1, 8), 16, 10) AS BIGINT)"


def seeded_bucket(seed: int, num_buckets: int) -> Column:
    """Return a uniform hash bucket in ``[0, num_buckets)``; duplicate ratings get the same bucket."""
    return (seeded_position(seed) % num_buckets).cast("int")
