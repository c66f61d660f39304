"""Error diagnostics for the additive model. ``predictions`` is the output of ``AdditiveModel.predict``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr

from starcast.functions.sql import literal
from starcast.functions.statistics import DECIMALS, rmse, zero_small_values
from starcast.models.additive import DEFAULT_LAMBDA, FACTORS, AdditiveModel, Recipe
from starcast.models.fitting import EffectFitter
from starcast.operators.features import with_calendar_features
from starcast.operators.partitions import union_all
from starcast.operators.sketches import estimate_quantiles

SEGMENTS = ("genres", "movie_age", "rating_year", "rating_month", "rating_hour")


def compute_errors_by_segment(
    predictions: DataFrame, segments: Sequence[str] = SEGMENTS
) -> DataFrame:
    """Return ``n_rows``, ``bias`` (prediction minus rating) and ``rmse`` per segment and value."""
    stringified = with_calendar_features(predictions).selectExpr(
        "rating", "prediction", *(f"string({name})" for name in segments)
    )
    unpivoted = stringified.unpivot(
        ["rating", "prediction"], list(segments), "segment", "segment_value"
    )
    errors = unpivoted.groupBy("segment", "segment_value").agg(
        count("*").alias("n_rows"),
        expr("avg(prediction - rating) AS bias"),
        rmse().alias("rmse"),
    )
    return zero_small_values(errors, "bias", "rmse")


def compute_calibration(predictions: DataFrame, band_width: float = 0.5) -> DataFrame:
    """Compare the mean prediction with the mean rating in each prediction ``band`` of ``band_width`` stars."""
    band = expr(
        f"floor(round(prediction, {DECIMALS}) / {band_width}D) * {band_width}D AS band"
    )
    band_stats = predictions.groupBy(band).agg(
        count("*").alias("n_rows"),
        avg("prediction").alias("avg_prediction"),
        avg("rating").alias("avg_rating"),
        rmse().alias("rmse"),
    )
    return zero_small_values(band_stats, "avg_prediction", "avg_rating", "rmse")


def summarize_fallback_causes(
    predictions: DataFrame, factors: Sequence[str] = FACTORS
) -> DataFrame:
    """Group rows by ``missing_factors`` and compare the fallback RMSE with that of using only the known effects."""
    missing_sql = ", ".join(
        f"if({factor}_effect IS NULL, {literal(factor)}, NULL)" for factor in factors
    )
    return predictions.groupBy(
        expr(f"if(fallback, concat_ws('+', {missing_sql}), 'none') AS missing_factors")
    ).agg(
        count("*").alias("n_rows"),
        rmse().alias("rmse"),
        rmse("partial_prediction").alias("partial_rmse"),
    )


def estimate_error_quantiles(
    predictions: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of the absolute error at each rating value."""
    estimates = estimate_quantiles(
        predictions, "rating", "abs(prediction - rating)", percentiles
    )
    return estimates.withColumnsRenamed({"n_values": "n_rows", "estimate": "abs_error"})


def build_shrinkage_report(train: DataFrame, lam: float = DEFAULT_LAMBDA) -> DataFrame:
    """Compare the mean absolute effect with and without regularization, per factor and ``support``.

    A value's support is its rating count rounded down to a power of two.
    """
    recipes = {"plain": Recipe.of(lam=0), "shrunken": Recipe.of(lam=lam)}
    fitter = EffectFitter(train).fit(recipes.values())
    support_sql = "shiftleft(1L, length(bin(n_rows)) - 1) AS support"
    abs_effects = union_all(
        table.selectExpr(
            f"{literal(factor)} AS factor",
            support_sql,
            "n_rows",
            f"abs(effect) AS {variant}",
        )
        for variant, recipe in recipes.items()
        for factor, table in fitter.model(recipe).effects.items()
    )
    report = abs_effects.groupBy("factor", "support").agg(
        count("plain").alias("n_values"),
        expr("sum(n_rows) FILTER (WHERE plain IS NOT NULL) AS n_rows"),
        avg("plain").alias("avg_abs_plain"),
        avg("shrunken").alias("avg_abs_shrunken"),
    )
    return zero_small_values(report, "avg_abs_plain", "avg_abs_shrunken")


def compute_effect_drift(
    old_model: AdditiveModel, new_model: AdditiveModel
) -> DataFrame:
    """Summarize, per ``factor``, how a retrained model differs from the one it would replace.

    ``kept_values`` have an effect in both models, ``added_values`` and ``dropped_values`` in only one.
    ``mean_shift`` and ``max_shift`` measure the absolute change in the kept values' effects.
    """
    effects = union_all(
        table.selectExpr(
            f"{literal(factor)} AS factor",
            f"string({factor}) AS value",
            f"effect AS {version}",
        )
        for version, model in (("old", old_model), ("new", new_model))
        for factor, table in model.effects.items()
    )
    per_value = effects.groupBy("factor", "value").agg(
        F.max("old").alias("old"), F.max("new").alias("new")
    )
    drift = per_value.groupBy("factor").agg(
        expr("count(old, new) AS kept_values"),
        expr("count_if(old IS NULL) AS added_values"),
        expr("count_if(new IS NULL) AS dropped_values"),
        expr("avg(abs(new - old)) AS mean_shift"),
        expr("max(abs(new - old)) AS max_shift"),
    )
    return zero_small_values(drift, "mean_shift", "max_shift")
