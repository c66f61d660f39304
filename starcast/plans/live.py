"""Streaming jobs over ``rating_feed``.

Each call processes only the feed files not yet processed for its ``output_dir`` and returns the job's
table, so it can run on a schedule. For a long-running stream, call ``start`` on the job's class.
"""

from pyspark.sql import DataFrame, SparkSession

from starcast.models.store import ModelStore
from starcast.plans.inputs import load_or_publish_model
from starcast.sources.tables import read_table, stream_table
from starcast.storage.scratch import frees_scratch, resolve_output_dir
from starcast.streaming import feed
from starcast.streaming.online import OnlineModel
from starcast.streaming.popularity import SlidingPopularity
from starcast.streaming.sessions import SESSION_GAP_SECONDS, RatingSessions


def stream_enrich_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append each event exactly once to a feature table with genres, movie age, month and hour."""
    job = feed.FeedFeatures(
        spark,
        resolve_output_dir(spark, output_dir),
        read_table(spark, data_dir, "movies"),
    )
    return job.catch_up(stream_table(spark, data_dir, "rating_feed"))


def stream_user_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each user's rating count, mean rating and latest rating."""
    job = feed.UserActivity(spark, resolve_output_dir(spark, output_dir))
    return job.catch_up(stream_table(spark, data_dir, "rating_feed"))


def stream_movie_effects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the global mean and regularized movie effects, starting from the rating history."""
    job = feed.MovieEffects(
        spark,
        resolve_output_dir(spark, output_dir),
        read_table(spark, data_dir, "ratings"),
    )
    return job.catch_up(stream_table(spark, data_dir, "rating_feed"))


def stream_feature_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the feed's mean rating by movie age, month and hour."""
    job = feed.LiveRatingProfile(
        spark,
        resolve_output_dir(spark, output_dir),
        read_table(spark, data_dir, "movies"),
    )
    return job.catch_up(stream_table(spark, data_dir, "rating_feed"))


def stream_sliding_popularity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each movie's rating count and mean over 24-hour windows that slide every six hours.

    Events that arrive more than a day late are tracked separately.
    """
    job = SlidingPopularity(spark, resolve_output_dir(spark, output_dir))
    return job.catch_up(stream_table(spark, data_dir, "rating_feed"))


def stream_rating_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    idle_seconds: int = SESSION_GAP_SECONDS,
) -> DataFrame:
    """Sessionize each user's ratings, closing idle sessions and correcting stored ones when late events arrive."""
    job = RatingSessions(spark, resolve_output_dir(spark, output_dir), idle_seconds)
    return job.catch_up(stream_table(spark, data_dir, "rating_feed"))


@frees_scratch
def stream_daily_rmse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Monitor the published model's daily RMSE, bias and fallback count on live ratings."""
    job_dir = resolve_output_dir(spark, output_dir)
    model = load_or_publish_model(spark, data_dir, model_dir or f"{job_dir}/model")
    job = feed.DailyErrorMonitor(spark, job_dir, model, model.catalogue)
    return job.catch_up(stream_table(spark, data_dir, "rating_feed"))


@frees_scratch
def stream_online_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Update all four effects from the feed, logging each event's prediction before training on it.

    The first run snapshots the model in ``model_dir`` as its initial state, so later versions do not affect the job.
    """
    job_dir = resolve_output_dir(spark, output_dir)
    initial_model_store = ModelStore(spark, f"{job_dir}/model")
    if model_dir and initial_model_store.is_empty():
        initial_model_store.publish(load_or_publish_model(spark, data_dir, model_dir))
    model = load_or_publish_model(spark, data_dir, f"{job_dir}/model")
    job = OnlineModel(spark, job_dir, model, model.catalogue)
    return job.catch_up(stream_table(spark, data_dir, "rating_feed"))
