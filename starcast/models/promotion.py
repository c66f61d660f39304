"""Model promotion: decide whether a retrained model should replace the current one."""

import hashlib
import math
from collections.abc import Iterable, Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit

from starcast.functions.sql import create_literal_df
from starcast.models.additive import AdditiveModel
from starcast.models.evaluation import error_sort_key, summarize_errors
from starcast.models.fitting import fit_additive
from starcast.operators.draws import to_exact_fraction
from starcast.operators.features import with_movie_features
from starcast.operators.partitions import estimate_size_bytes
from starcast.operators.ranking import with_running_total
from starcast.session import run_in_parallel
from starcast.sources.tables import filter_rated
from starcast.storage.scratch import materialize, materialize_partitions

TRIAL_FRACTION = 0.1


def hold_out_latest_events(
    feed: DataFrame, fraction: float = TRIAL_FRACTION
) -> list[DataFrame]:
    """Deduplicate rated events and materialize two tables: the earlier events, and the latest ``fraction``, rounded up."""
    events = materialize(filter_rated(feed).dropDuplicates(["event_id"]))
    ranked = with_running_total(
        events, [desc("received_at"), desc("event_id")], lit(1), "from_end"
    )
    is_holdout = (
        col("from_end") <= math.ceil(events.count() * to_exact_fraction(fraction))
    ).cast("int")
    return materialize_partitions(
        ranked.select(*feed.columns, is_holdout.alias("part")), "part", ([0], [1])
    )


def build_trial_label(sources: Iterable[DataFrame]) -> str:
    """Build a trial label by hashing the input file paths and sizes, so a rerun can identify what it already published."""
    inputs = [
        (sorted(source.inputFiles()), estimate_size_bytes(source)) for source in sources
    ]
    return f"trial-{hashlib.sha256(repr(inputs).encode()).hexdigest()[:16]}"


def fit_with_catalogue(ratings: DataFrame, movies: DataFrame) -> AdditiveModel:
    """Fit the four-factor model and attach ``movies`` as its scoring catalogue."""
    return replace(
        fit_additive(materialize(with_movie_features(filter_rated(ratings), movies))),
        catalogue=movies,
    )


def select_best_model(
    models: Mapping[str, AdditiveModel], holdout: DataFrame
) -> tuple[str, DataFrame]:
    """Return the name of the model with the lowest RMSE on ``holdout``, and one row of metrics per model.

    Ties go to the first model. The rows have ``model``, ``fitted_rows``, ``trial_rows``, ``fallback_rows``,
    ``rmse`` and ``in_use``.
    """

    def score_model(name: str) -> dict:
        model = models[name]
        errors = summarize_errors(
            model.predict(with_movie_features(holdout, model.catalogue))
        )
        metrics = errors.withColumnRenamed("n_rows", "trial_rows").collect()[0]
        return {"model": name, "fitted_rows": model.n_rows, **metrics.asDict()}

    scores = run_in_parallel(holdout.sparkSession, score_model, models)
    best_name = min(scores, key=lambda row: error_sort_key(row["rmse"]))["model"]
    count_cols = (
        col(name).cast("bigint")
        for name in ("fitted_rows", "trial_rows", "fallback_rows")
    )
    scores_df = create_literal_df(holdout.sparkSession, scores).select(
        "model", *count_cols, col("rmse").cast("double")
    )
    return best_name, scores_df.withColumn("in_use", col("model") == best_name)
