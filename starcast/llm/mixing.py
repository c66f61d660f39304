"""Mix sources to target weights with weighted fair queueing, using only DataFrame operations.

Each source is a queue of shuffled documents. A document's virtual finish time is its source's
cumulative word count, including the document, divided by the source's target weight. Ordering by
finish time keeps every segment of the stream close to the targets, so the mix is that stream truncated
at the budget. Both running totals use range-partitioned sorts, so a large source is split across tasks.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    regexp_count,
    when,
    xxhash64,
)

from starcast.llm.corpus import document_key, replicate_documents
from starcast.operators.joins import lookup
from starcast.operators.ranking import with_running_total
from starcast.storage.scratch import discard, materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Sum weights as decimals so that results are deterministic regardless of summation order.
WEIGHT_DECIMAL_TYPE = "decimal(28, 12)"


class MixResult(NamedTuple):
    """The result of ``mix_sources``.

    ``documents`` has one row per input row: ``key``, ``doc_id``, ``source``, ``size``,
    ``source_size``, the source's ``target`` and the number of ``repeats`` in the mix.
    ``schedule`` has one row per occurrence of a document: ``key``, ``doc_id``, ``source``, ``size``,
    ``epoch`` and ``position``, its word offset in the mixed stream.
    """

    documents: DataFrame
    schedule: DataFrame

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the document columns of ``docs``, with one row per occurrence of a document in the mix."""
        repeat_counts = self.documents.groupBy("key").agg(
            count("*").alias("copies"), F.sum("repeats").alias("repeats")
        )
        return replicate_documents(docs, _key(), repeat_counts)


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` to the sources round-robin, in code point order with nulls last."""
    sources = with_running_total(
        docs.select("source").distinct(), [asc_nulls_last("source")], lit(1), "place"
    )
    return sources.select(
        "source", lit(list(cycle))[(col("place") - 1) % len(cycle)].alias("weight")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float,
    max_epochs: int,
    seed: int = 0,
) -> MixResult:
    """Sample whole documents up to ``budget_share`` times the word count of ``docs``, allocated by ``weights``.

    ``docs`` has ``doc_id``, ``text`` and ``source``; ``weights`` has ``source`` and ``weight``. Each
    source is read at most ``max_epochs`` times, and any shortfall is redistributed to the other sources
    by weight. A source undershoots its target by less than one document.

    A null source is treated as a separate source. Documents without words (including null text) and
    sources without a positive weight are never sampled. A source listed twice gets its larger weight.
    Duplicate rows and rows with a null id are treated as ordinary documents. Ties in finish time are
    broken by source order. The result depends on ``seed``, but not on row order or partitioning.
    Texts are never truncated, extra columns are ignored regardless of their names, and empty input
    produces an empty mix.
    """
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    doc_sizes = materialize(
        docs.select(_key().alias("key"), "source", word_count.alias("size"))
    )
    shuffle_order = ["source", xxhash64(lit(seed), "key"), "key"]
    queue = materialize(
        with_running_total(doc_sizes, shuffle_order, col("size"), "queued")
    )
    discard(doc_sizes)

    source_stats = _compute_source_stats(queue, weights)
    budget = budget_share * (source_stats.agg(F.sum("source_size")).first()[0] or 0)
    capacity = col("source_size") * max_epochs
    fair_share = col("weight") * _solve_words_per_weight(source_stats, capacity, budget)
    rows = lookup(queue, source_stats).withColumns(
        {"target": least(capacity, fair_share), "doc_id": col("key.doc_id")}
    )

    is_eligible = expr("size > 0 AND target > 0")
    doc_epochs = rows.filter(is_eligible).withColumn(
        "epoch", explode(lit(list(range(max_epochs))))
    )
    doc_epochs = doc_epochs.withColumn(
        "finish", expr("(epoch * source_size + queued - source_start) / target")
    )
    scheduled = with_running_total(
        doc_epochs, ["finish", "queued", "epoch"], col("size"), "served"
    )
    in_budget = col("served") <= budget

    columns = ["key", "doc_id", "source", "size", "source_size", "target"]
    repeat_counts = (
        scheduled.groupBy("queued", *columns)
        .agg(count_if(in_budget).alias("repeats"))
        .drop("queued")
    )
    return MixResult(
        documents=repeat_counts.union(
            rows.filter(~is_eligible).select(*columns, lit(0).cast("long"))
        ),
        schedule=scheduled.filter(in_budget).selectExpr(
            *columns[:4], "epoch", "served - size AS position"
        ),
    )


def _key() -> Column:
    return document_key("source", "text")


def _compute_source_stats(queue: DataFrame, weights: DataFrame) -> DataFrame:
    """Materialize each source's word count, weight and starting word offset in the queue."""
    sizes = queue.selectExpr("source", "size", "queued - size AS start")
    decimal_weights = weights.select(
        "source", col("weight").try_cast(WEIGHT_DECIMAL_TYPE)
    )
    per_source = sizes.unionByName(decimal_weights, allowMissingColumns=True).groupBy(
        "source"
    )
    source_stats = per_source.agg(
        F.sum("size").alias("source_size"),
        F.min("start").alias("source_start"),
        greatest(F.max("weight"), lit(0)).alias("weight"),
    )
    return materialize(source_stats.filter("source_size IS NOT NULL"))


def _solve_words_per_weight(
    source_stats: DataFrame, capacity: Column, budget: float
) -> float:
    """Find the words per unit of weight by water-filling, until the non-exhausted sources fill the budget."""
    level = 0.0
    while True:
        is_exhausted = capacity <= col("weight") * level
        exhausted_words, active_weight = source_stats.agg(
            F.sum(when(is_exhausted, capacity)),
            F.sum(when(~is_exhausted, col("weight"))),
        ).first()
        next_level = (
            (budget - (exhausted_words or 0)) / float(active_weight)
            if active_weight
            else level
        )
        if next_level <= level:
            return level
        level = next_level
