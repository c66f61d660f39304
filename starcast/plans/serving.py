"""Model serving jobs: publishing, batch scoring and recommendations, using a model fitted on all ratings."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from starcast.models import promotion, recommend
from starcast.models.additive import AdditiveModel
from starcast.models.diagnostics import compute_effect_drift
from starcast.models.fitting import fit_additive
from starcast.models.store import ModelStore
from starcast.operators import upserts
from starcast.operators.features import with_movie_features
from starcast.operators.similarity import find_nearest_movies
from starcast.plans.inputs import (
    materialize_model_rows,
    load_or_publish_model,
    load_ratings_and_movies,
)
from starcast.session import run_in_parallel
from starcast.sources.tables import read_table
from starcast.storage.scratch import frees_scratch, materialize, resolve_output_dir
from starcast.storage.versions import publish


@frees_scratch
def publish_rating_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Fit the four-effect model on all ratings, publish it atomically, and return the reloaded model's parameters."""
    store = ModelStore(spark, resolve_output_dir(spark, model_dir))
    store.publish(fit_additive(materialize_model_rows(spark, data_dir, keep_ts=False)))
    return store.load().listing_with_mean()


@frees_scratch
def score_request_batch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Write a prediction for every request using the model in ``model_dir``, publishing one first if none exists."""
    model = load_or_publish_model(spark, data_dir, model_dir)
    scored = model.predict(
        with_movie_features(
            read_table(spark, data_dir, "score_requests"), model.catalogue
        )
    )
    predictions = scored.select(
        "request_id", "user_id", "movie_id", "prediction", "fallback"
    )
    return publish({"predictions": predictions}, output_dir)["predictions"]


@frees_scratch
def fold_in_new_users(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Add effects for the feed's new users to the model in ``model_dir``, and return those effects.

    If there is no model yet, the full four-effect model is published first.
    """
    model_path = resolve_output_dir(spark, model_dir)
    load_or_publish_model(spark, data_dir, model_path)
    return ModelStore(spark, model_path).add_users(
        read_table(spark, data_dir, "rating_feed").dropDuplicates(["event_id"])
    )


@frees_scratch
def retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Retrain on the updated ratings and catalogue, and promote the new model only if it beats the current one.

    Both are evaluated on a holdout set, the latest 10% of the feed's rated events, which this job never trains on.
    The ``current`` model is loaded from ``model_dir`` (default ``output_dir/model``), or fitted on the historical
    ratings if none exists. It is written to ``output_dir`` along with the ``candidate`` and their ``trial`` scores.
    If the candidate is not promoted, the serving model is unchanged. A rerun on the same files repeats the
    same evaluation, even if the first run promoted its candidate.
    """
    output_path = resolve_output_dir(spark, output_dir)
    tables = [
        read_table(spark, data_dir, name)
        for name in ("ratings", "movies", "rating_feed", "movie_updates")
    ]
    ratings, movies, feed, updates = tables
    serving_store = ModelStore(spark, model_dir or f"{output_path}/model")
    trial_label = promotion.build_trial_label(tables)
    train_events, holdout_events = promotion.hold_out_latest_events(feed)

    def load_or_fit_current() -> AdditiveModel:
        model = serving_store.load_before(trial_label) or promotion.fit_with_catalogue(
            ratings, movies
        )
        return replace(model, catalogue=model.catalogue or movies)

    def fit_candidate() -> AdditiveModel:
        catalogue = materialize(upserts.compute_current_catalogue(movies, updates))
        return promotion.fit_with_catalogue(
            upserts.compute_current_ratings(ratings, train_events), catalogue
        )

    def publish_and_reload(name: str) -> AdditiveModel:
        store = ModelStore(spark, f"{output_path}/{name}")
        store.publish(model_builders[name]())
        return store.load()

    model_builders = {"current": load_or_fit_current, "candidate": fit_candidate}
    models = dict(
        zip(model_builders, run_in_parallel(spark, publish_and_reload, model_builders))
    )
    best_name, scores = promotion.select_best_model(models, holdout_events)
    report = publish({"scores": scores}, f"{output_path}/trial")["scores"]
    if best_name == "candidate" or serving_store.is_empty():
        serving_store.publish(models[best_name], trial_label)
    return report


@frees_scratch
def refit_effect_drift(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Measure drift between the published effects and a refit on history plus feed, to decide whether to retrain."""
    ratings, movies = load_ratings_and_movies(spark, data_dir)
    events = (
        read_table(spark, data_dir, "rating_feed")
        .dropDuplicates(["event_id"])
        .select(*ratings.columns)
    )
    refit_model = fit_additive(
        materialize(with_movie_features(ratings.union(events), movies, keep_ts=False))
    )
    return compute_effect_drift(
        load_or_publish_model(spark, data_dir, model_dir), refit_model
    )


@frees_scratch
def recommend_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend to every user the ten unrated movies with the highest predicted rating."""
    features = materialize_model_rows(spark, data_dir)
    return recommend.recommend_additive(
        fit_additive(features), features, read_table(spark, data_dir, "movies")
    )


@frees_scratch
def top_movies_per_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten movies per genre combination by regularized mean, so rarely rated movies do not dominate."""
    return recommend.rank_top_movies_per_genres(
        *load_ratings_and_movies(spark, data_dir)
    )


@frees_scratch
def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each movie's ten nearest neighbours by item-item similarity over the users who rated both."""
    return find_nearest_movies(read_table(spark, data_dir, "ratings"))
