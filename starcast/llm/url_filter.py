"""Filter URLs using site rules and a block list of any size.

The block list is summarised in a blocked Bloom filter of bounded size, which is available to every task.
Most URLs miss the filter and are never shuffled. Only possible hits go through an exact hash join with
the list, which removes the false positives.
"""

import math
from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, explode, lit, when

from starcast.llm.bloom import MAX_BLOCKS, BlockedBloomFilter, get_num_blocks
from starcast.llm.urls import canonical_url, url_host, url_path
from starcast.operators.partitions import estimate_size_bytes, get_shuffle_partitions
from starcast.operators.sizes import MAX_HASHED_PARTITION_BYTES
from starcast.operators.skew import salt_for
from starcast.storage.scratch import materialize, materialize_partitions


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, applied to paths that start with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def filter_urls(
    pages: DataFrame,
    block_list: DataFrame,
    rules: Sequence[Rule] = (),
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Label each page's ``url`` as allowed or blocked; the ``url`` column of ``block_list`` need not be canonical.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``canonical_url`` and ``listed``.
    The longest matching rule takes precedence, with ties going to the earlier rule. If no rule matches,
    a page is blocked if and only if its canonical URL is in the block list.

    Every input row produces one output row, including duplicates and rows with a null id. A URL that is
    null or lacks ``://`` has an empty host and path. Null and duplicate block list entries have no effect,
    an empty list blocks nothing, and empty input returns no rows. URLs are never truncated, and
    other columns are ignored regardless of name.
    """
    url = col("url")
    canonical = canonical_url(url).alias("canonical_url")
    blocked_urls_df = materialize(block_list.select(canonical).distinct()).dropna()
    bloom_filter = BlockedBloomFilter.build(
        blocked_urls_df,
        "canonical_url",
        get_num_blocks(blocked_urls_df.count(), max_blocks),
    )

    parsed_df = pages.select(
        "page_id", url_host(url).alias("host"), url_path(url).alias("path"), canonical
    )
    probed_df = bloom_filter.probe(parsed_df, "canonical_url").withColumn(
        "possible_hit", col("possible_hit").cast("int")
    )
    misses_df, possible_hits_df = materialize_partitions(
        probed_df, "possible_hit", ([0], [1])
    )
    salt = salt_for(possible_hits_df, "canonical_url", "page_id")
    salted_hits_df = possible_hits_df.withColumn("salt", salt.of_row)
    salted_blocked_df = blocked_urls_df.withColumns(
        {"listed": lit(True), "salt": explode(salt.all_of_key)}
    )
    # Each task builds a hash table from its partition of the block list, so a large list needs more partitions.
    num_partitions = math.ceil(
        estimate_size_bytes(blocked_urls_df) / MAX_HASHED_PARTITION_BYTES
    )
    if num_partitions > get_shuffle_partitions(pages.sparkSession):
        salted_blocked_df, salted_hits_df = (
            df.repartition(num_partitions, "canonical_url", "salt")
            for df in (salted_blocked_df, salted_hits_df)
        )
    joined_df = salted_hits_df.join(
        salted_blocked_df.hint("shuffle_hash"), ["canonical_url", "salt"], "left"
    )
    flagged_df = joined_df.unionByName(misses_df, allowMissingColumns=True).fillna(
        {"listed": False}
    )

    return flagged_df.withColumn("best", _longest_matching_rule(rules)).selectExpr(
        "page_id",
        "host",
        "path",
        "best[0] AS rule",
        "coalesce(best[1], if(listed, 'block', 'allow')) AS verdict",
        "canonical_url",
        "listed",
    )


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return the name and verdict of the longest rule matching a row's ``host`` and ``path``, or null."""
    cases = []
    for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
        matches_host = concat(lit("."), "host").endswith(f".{rule.host.lower()}")
        matches_rule = matches_host & col("path").startswith(rule.path)
        cases.append(when(matches_rule, lit([rule.host + rule.path, rule.verdict])))
    return coalesce(*cases, lit(None).cast("array<string>"))
