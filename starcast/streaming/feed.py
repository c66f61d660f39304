"""Tables that are updated incrementally from the live rating feed.

Aggregates are stored as sums and counts, which can be merged in any order. Late events therefore
need no special handling, and a batch writes only the keys it updates.
"""

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from starcast.functions.calendar import utc_date
from starcast.functions.sql import literal
from starcast.functions.statistics import zero_small_values
from starcast.models.additive import DEFAULT_LAMBDA, AdditiveModel
from starcast.operators.features import with_month_and_hour, with_movie_features
from starcast.operators.profiles import feature_values
from starcast.sources.tables import SCHEMAS, filter_rated
from starcast.storage.merge_table import MergeOnReadTable, add_up
from starcast.storage.versions import VersionedDirectory
from starcast.streaming.jobs import FeedJob


class FeedFeatures(FeedJob):
    """Enriches every event, rated or not, with genres, movie age, month and hour, and appends it to a table."""

    SCHEMA = f"event_id bigint, {SCHEMAS['ratings']}, genres string, movie_age int, rating_month int, rating_hour int"

    def __init__(self, spark: SparkSession, folder: str, movies: DataFrame):
        super().__init__(spark, folder)
        self._movies = movies
        self._table = VersionedDirectory(spark, f"{folder}/features")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._table.append(
            with_month_and_hour(with_movie_features(batch, self._movies)), batch_id
        )

    def result(self) -> DataFrame:
        return self._table.read_appended(self.SCHEMA)


class UserActivity(FeedJob):
    """Maintains each user's rating count, mean rating, and latest rating by ``ts``, with ties broken by event id."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        latest_type = (
            "struct<ts: bigint, event_id: bigint, movie_id: bigint, rating: double>"
        )
        schema = (
            f"user_id bigint, user_count bigint, stars double, latest {latest_type}"
        )
        self._table = MergeOnReadTable(
            spark, f"{folder}/users", schema, ["user_id"], self._merge
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        changes = filter_rated(batch).selectExpr(
            "user_id",
            "1L AS user_count",
            "rating AS stars",
            "struct(ts, event_id, movie_id, rating) AS latest",
        )
        self._table.upsert(changes, batch_id)

    def result(self) -> DataFrame:
        latest_exprs = (
            f"latest.{name} AS last_{name}" for name in ("ts", "movie_id", "rating")
        )
        return self._table.read().selectExpr(
            "user_id", "user_count", "stars / user_count AS avg_rating", *latest_exprs
        )

    @staticmethod
    def _merge(grouped: GroupedData) -> DataFrame:
        return grouped.agg(
            F.sum("user_count").alias("user_count"),
            F.sum("stars").alias("stars"),
            F.max("latest").alias("latest"),
        )


class MovieEffects(FeedJob):
    """Maintains the global mean and each movie's regularized effect, over ``history`` plus the feed.

    Every event changes the mean and therefore all effects, so they are derived from the stored totals
    at read time instead of being rewritten for each batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        history: DataFrame,
        lam: float = DEFAULT_LAMBDA,
    ):
        super().__init__(spark, folder)
        self._lam = lam
        schema = "movie_id bigint, movie_count bigint, stars double"
        self._table = MergeOnReadTable(
            spark,
            f"{folder}/totals",
            schema,
            ["movie_id"],
            add_up("movie_count", "stars"),
        )
        self._table.initialize(self._contributions(history))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._table.upsert(self._contributions(batch), batch_id)

    def result(self) -> DataFrame:
        totals = self._table.read()
        mu_sql = f"double({literal(totals.selectExpr('sum(stars) / sum(movie_count)').collect()[0][0])})"
        effect_sql = (
            f"(stars - movie_count * {mu_sql}) / (movie_count + {self._lam}D) AS effect"
        )
        return zero_small_values(
            totals.selectExpr("movie_id", "movie_count", f"{mu_sql} AS mu", effect_sql),
            "effect",
        )

    @staticmethod
    def _contributions(ratings: DataFrame) -> DataFrame:
        return filter_rated(ratings).selectExpr(
            "movie_id", "1L AS movie_count", "rating AS stars"
        )


class LiveRatingProfile(FeedJob):
    """Maintains the event count and mean rating per movie age, month and hour."""

    FEATURES = ("movie_age", "rating_month", "rating_hour")

    def __init__(self, spark: SparkSession, folder: str, movies: DataFrame):
        super().__init__(spark, folder)
        self._movies = movies
        schema = "feature string, feature_value int, n_rows bigint, stars double"
        keys = ["feature", "feature_value"]
        self._table = MergeOnReadTable(
            spark, f"{folder}/profile", schema, keys, add_up("n_rows", "stars")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        features = feature_values(
            with_month_and_hour(with_movie_features(batch, self._movies)), self.FEATURES
        )
        self._table.upsert(
            features.selectExpr("*", "1L AS n_rows", "rating AS stars"), batch_id
        )

    def result(self) -> DataFrame:
        return self._table.read().selectExpr(
            "feature", "feature_value", "n_rows", "stars / n_rows AS avg_rating"
        )


class DailyErrorMonitor(FeedJob):
    """Tracks the fallback count, bias and RMSE of a fixed ``model`` per UTC rating date."""

    def __init__(
        self, spark: SparkSession, folder: str, model: AdditiveModel, movies: DataFrame
    ):
        super().__init__(spark, folder)
        self._model = model
        self._movies = movies
        schema = "rating_date date, n_rows bigint, fallback_rows bigint, errors double, squared_errors double"
        merge = add_up("n_rows", "fallback_rows", "errors", "squared_errors")
        self._table = MergeOnReadTable(
            spark, f"{folder}/days", schema, ["rating_date"], merge
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        scored = self._model.predict(
            with_movie_features(filter_rated(batch), self._movies)
        )
        changes = scored.withColumn("rating_date", utc_date("ts")).selectExpr(
            "rating_date",
            "1L AS n_rows",
            "bigint(fallback) AS fallback_rows",
            "prediction - rating AS errors",
            "pow(prediction - rating, 2) AS squared_errors",
        )
        self._table.upsert(changes, batch_id)

    def result(self) -> DataFrame:
        daily_metrics = self._table.read().selectExpr(
            "rating_date",
            "n_rows",
            "fallback_rows",
            "errors / n_rows AS bias",
            "sqrt(squared_errors / n_rows) AS rmse",
        )
        return zero_small_values(daily_metrics, "bias", "rmse")
