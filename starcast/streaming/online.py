"""Online learning of an additive model from the live feed."""

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, isnull, lit

from starcast.functions.sql import explode_rows, literal
from starcast.models.additive import AdditiveModel, Term
from starcast.operators.features import with_movie_features
from starcast.operators.partitions import union_all
from starcast.operators.skew import build_hot_key_predicate
from starcast.session import holding
from starcast.sources.tables import RATING_COLUMNS, SCHEMAS, filter_rated
from starcast.storage.buckets import get_bucket_keys
from starcast.storage.merge_table import MergeOnReadTable, add_up, merge_by_max
from starcast.storage.scratch import materialize, materialize_buckets
from starcast.streaming.jobs import FeedJob

# Target number of events per task. Does not affect results.
EVENTS_PER_CHUNK = 250_000
# Allows a bucketed join without a shuffle when the bucket key is only a subset of the join keys.
_CO_PARTITION_CONF = ("spark.sql.requireAllClusterKeysForCoPartition", "false")


class OnlineModel(FeedJob):
    """Predicts each rated event, then adds it to the totals from which the effects of ``model`` are computed.

    The model is updated once per ``period_seconds`` of ``received_at``, so a prediction uses exactly
    the events of earlier periods. A batch with events in already processed periods replays the logged
    events from its earliest period onward; file order, batch size and restarts therefore never change
    the result. Running totals let one batch cover any number of periods at once. The global mean
    ``mu`` stays fixed.

    A batch is bucketed into chunks (the ``lot`` column) that co-locate a period's events, which are not
    shuffled again while the factors are updated. Only sums per value and period are shuffled, to
    compute their running totals and join them back to their chunk.

    The result logs each event's ``prediction`` and ``fallback``, along with the ``frozen_prediction``
    of the initial model.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: AdditiveModel,
        movies: DataFrame,
        period_seconds: int = 3600,
    ):
        super().__init__(spark, folder)
        self._start = model
        self._movies = movies
        self._period_seconds = period_seconds
        # Per factor, the log also stores the event's value, its residual, and the residual's change in its last batch.
        fields = ["batch_id bigint", "is_new boolean", *SCHEMAS["ratings"].split(", ")]
        fields += ["prediction double", "fallback boolean", "frozen_prediction double"]
        for factor in model.factors:
            fields += [
                f"{factor}_value string",
                f"{factor}_residual double",
                f"{factor}_change double",
            ]
        schema = f"period bigint, event_id bigint, {', '.join(fields)}"
        columns = [field.split()[0] for field in fields]
        self._log = MergeOnReadTable(
            spark,
            f"{folder}/predictions",
            schema,
            ["period", "event_id"],
            merge_by_max(*columns),
        )
        # Using one table for all factors makes a batch's update atomic.
        schema = "factor string, value string, n_rows bigint, residual double"
        keys = ["factor", "value"]
        self._totals = MergeOnReadTable(
            spark, f"{folder}/totals", schema, keys, add_up("n_rows", "residual")
        )
        self._totals.initialize(union_all(map(self._starting_totals, model.terms)))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # Write the log first: if the job stops between the two writes, the totals are recovered from it.
        if not self._log.has_batch(batch_id):
            with holding(self.spark, *_CO_PARTITION_CONF):
                log_entries = self._replay(filter_rated(batch)).withColumn(
                    "batch_id", lit(batch_id)
                )
                self._log.upsert(log_entries, batch_id, unique_keys=True)
        self._totals.upsert(
            self._per_factor(
                self._log.read_batch(batch_id), "bigint(is_new)", "{}_change"
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self._log.read().select(
            "event_id", *RATING_COLUMNS, "prediction", "fallback", "frozen_prediction"
        )

    def current_model(self) -> AdditiveModel:
        """Return the model as of the last committed batch, ready for scoring or publishing."""
        totals, effects = self._totals.read(), {}
        for factor, lam in self._start.terms:
            key_sql = f"CAST(value AS {dict(self._start.effects[factor].dtypes)[factor]}) AS {factor}"
            factor_totals = totals.filter(f"factor = {literal(factor)}")
            effects[factor] = factor_totals.selectExpr(
                key_sql, "n_rows", f"residual / (n_rows + {lam}D) AS effect"
            )
        (n_rows,) = (
            effects[self._start.factors[0]]
            .selectExpr("coalesce(sum(n_rows), 0)")
            .collect()[0]
        )
        return AdditiveModel(self._start.mu, n_rows, self._start.terms, effects)

    def _starting_totals(self, term: Term) -> DataFrame:
        return self._start.effects[term.factor].selectExpr(
            f"{literal(term.factor)} AS factor",
            f"string({term.factor}) AS value",
            "n_rows",
            f"effect * (n_rows + {term.lam}D) AS residual",
        )

    def _replay(self, batch: DataFrame) -> DataFrame:
        """Return log rows for the batch's events, and for all logged events from its earliest period onward."""
        factors = self._start.factors
        period_sql = f"unix_seconds(received_at) DIV {self._period_seconds:d}"
        batch = batch.selectExpr("event_id", *RATING_COLUMNS, f"{period_sql} AS period")
        (min_period,) = batch.selectExpr("min(period)").collect()[0]
        replayed = materialize(
            self._log.read().filter(f"period >= {literal(min_period)}")
        )
        new_events = self._start.predict(
            with_movie_features(batch, self._movies)
        ).selectExpr(
            *(*batch.columns, "prediction AS frozen_prediction"),
            *(f"string({factor}) AS {factor}_value" for factor in factors),
        )
        chunk_key, n_chunks = _assign_chunks(
            union_all(df.select("period") for df in (batch, replayed))
        )

        def bucket_by_chunk(df: DataFrame) -> DataFrame:
            return materialize_buckets(df.repartition(n_chunks, "lot"), "lot", n_chunks)

        # Casting ids to strings again after reading is cheaper than shuffling and storing both forms.
        id_strings = {
            f"{factor}_value": col(factor).cast("string")
            for factor in factors
            if factor in RATING_COLUMNS
        }
        combined = union_all([new_events, replayed.drop("prediction", "fallback")])
        events = bucket_by_chunk(
            combined.drop(*id_strings).withColumn("lot", chunk_key)
        )
        events = events.withColumns(
            {**id_strings, "mu": expr(f"double({literal(self._start.mu)})")}
        )

        current_totals = self._totals.read_matching(
            self._per_factor(events, "0L", "0D")
        )
        with_retractions = current_totals.unionByName(
            self._per_factor(replayed, "-1L", "-{}_residual")
        )
        base_totals = materialize(
            self._totals.merge(with_retractions.groupBy("factor", "value"))
        )
        effects = {}
        for term in self._start.terms:
            effects[term.factor] = bucket_by_chunk(
                self._learn(term, events, effects, base_totals)
            )
        return self._log_rows(events, effects)

    def _per_factor(self, log: DataFrame, n_rows: str, residual: str) -> DataFrame:
        """Explode each log row into one totals update per factor; the factor name replaces ``{}`` in ``residual``."""
        changes = (
            {
                "factor": literal(name),
                "value": f"{name}_value",
                "n_rows": n_rows,
                "residual": residual.format(name),
            }
            for name in self._start.factors
        )
        return log.select(explode_rows(changes))

    @staticmethod
    def _learn(
        term: Term,
        events: DataFrame,
        effects: dict[str, DataFrame],
        base_totals: DataFrame,
    ) -> DataFrame:
        """Return, per chunk, value and period, the effect ``before`` and ``after`` that period's events in all chunks.

        ``effects`` holds the results for the preceding factors.
        """
        grouped = _with_effects(events, effects).groupBy(
            "lot", col(f"{term.factor}_value").alias("value"), "period"
        )
        deltas = grouped.agg(
            count("*").alias("n_rows"),
            expr(f"sum({_build_residual_sql(effects)}) AS residual"),
        )
        totals = base_totals.filter(f"factor = {literal(term.factor)}")
        # The stored totals have a null period, so they sort first in every running total.
        combined = union_all(
            [
                deltas,
                totals.selectExpr(
                    "value", "n_rows AS stored_rows", "residual AS stored_residual"
                ),
            ]
        )
        running_window = "OVER (PARTITION BY value ORDER BY period)"
        period_window = "OVER (PARTITION BY value ORDER BY period RANGE BETWEEN CURRENT ROW AND CURRENT ROW)"
        running_totals = combined.selectExpr(
            *("lot", "value", "period"),
            f"sum(n_rows) {period_window} AS new_rows",
            f"sum(residual) {period_window} AS new_residual",
            f"sum(coalesce(n_rows, stored_rows)) {running_window} AS all_rows",
            f"coalesce(sum(stored_residual) {running_window}, 0) + sum(residual) {running_window} AS all_residual",
        )
        effect_before_sql = (
            f"(all_residual - new_residual) / (all_rows - new_rows + {term.lam}D)"
        )
        return running_totals.filter("lot IS NOT NULL").selectExpr(
            *("lot", "value", "period"),
            f"if(all_rows > new_rows, {effect_before_sql}, NULL) AS before",
            f"all_residual / (all_rows + {term.lam}D) AS after",
        )

    @staticmethod
    def _log_rows(events: DataFrame, effects: dict[str, DataFrame]) -> DataFrame:
        prediction_sql = " + ".join(["mu", *(f"{factor}_before" for factor in effects)])
        column_sql = {
            "prediction": f"coalesce({prediction_sql}, mu)",
            "fallback": f"({prediction_sql}) IS NULL",
        }
        for index, factor in enumerate(effects):
            residual_sql = _build_residual_sql(list(effects)[:index])
            column_sql[f"{factor}_residual"] = residual_sql
            column_sql[f"{factor}_change"] = (
                f"{residual_sql} - coalesce({factor}_residual, 0)"
            )
        columns = {name: expr(sql) for name, sql in column_sql.items()}
        return _with_effects(events, effects).withColumns(
            {**columns, "is_new": isnull("batch_id")}
        )


def _assign_chunks(periods: DataFrame) -> tuple[Column, int]:
    """Return the chunk key expression and the number of chunks. Skewed periods are salted across all chunks."""
    spark = periods.sparkSession
    cores = spark.sparkContext.defaultParallelism
    n_chunks = cores * max(math.ceil(periods.count() / EVENTS_PER_CHUNK / cores), 1)
    is_hot_period = build_hot_key_predicate(periods, "period", 2 * n_chunks) or "false"
    index_sql = (
        f"int(pmod(xxhash64(period, if({is_hot_period}, event_id, NULL)), {n_chunks}))"
    )
    return (
        expr(
            f"array({', '.join(map(str, get_bucket_keys(spark, n_chunks)))})[{index_sql}]"
        ),
        n_chunks,
    )


def _build_residual_sql(preceding_factors: Iterable[str]) -> str:
    """Return SQL for the residual after ``preceding_factors``, using their effects at the end of the event's period."""
    return " - ".join(
        ["rating - mu", *(f"{factor}_after" for factor in preceding_factors)]
    )


def _with_effects(events: DataFrame, effects: dict[str, DataFrame]) -> DataFrame:
    """Join each fitted factor's effect before and after the event's period onto ``events``."""
    for factor, table in effects.items():
        lookup = table.toDF(
            "_lot", "_value", "_period", f"{factor}_before", f"{factor}_after"
        ).hint("shuffle_hash")
        join_condition = expr(
            f"lot = _lot AND {factor}_value <=> _value AND period <=> _period"
        )
        events = events.join(lookup, join_condition, "left").drop(
            "_lot", "_value", "_period"
        )
    return events
