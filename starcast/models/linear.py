"""Ordinary least squares regression of the rating on a few numeric features."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from starcast.functions.sql import explode_rows, literal
from starcast.functions.statistics import rmse, zero_small_values
from starcast.operators.features import NUMERIC_FEATURES

# Standardized features that are collinear within this tolerance are treated as exactly collinear.
COLLINEARITY_TOLERANCE = 1e-11


def fit_linear_model(
    train: DataFrame, features: Sequence[str] = NUMERIC_FEATURES
) -> DataFrame:
    """Return ``term`` and ``coefficient`` for the intercept and each feature, with ``n_rows`` and ``train_rmse``.

    Rows with a null rating or feature are dropped. A constant feature gets 0, and collinear features share their weight.
    """
    complete_rows = train.dropna(subset=["rating", *features])
    coefficients = _solve_normal_equations(complete_rows, features)
    prediction_sql = " + ".join(
        f"{literal(value)} * {name}"
        for value, name in zip(coefficients, ("1D", *features))
    )
    terms = (
        {"term": literal(name), "coefficient": f"double({literal(value)})"}
        for name, value in zip(("intercept", *features), coefficients)
    )
    metrics = complete_rows.agg(
        count("*").alias("n_rows"), rmse(prediction_sql).alias("train_rmse")
    )
    return zero_small_values(
        metrics.select(explode_rows(terms), "n_rows", "train_rmse"),
        "coefficient",
        "train_rmse",
    )


def _solve_normal_equations(
    df: DataFrame, features: Sequence[str]
) -> list[float | None]:
    """Return the coefficients, intercept first, from means and covariances computed in one pass."""
    columns = [*features, "rating"]
    moments = df.selectExpr(
        f"array({', '.join(f'avg({name})' for name in columns)}) AS means",
        f"array({', '.join(f'min({name}) < max({name})' for name in features)}) AS varies",
        f"array({', '.join(f'covar_pop({x}, {y})' for x, y in combinations_with_replacement(columns, 2))}) AS upper",
    ).collect()[0]
    if moments.means[-1] is None:
        return [None] * len(columns)
    covariance = np.zeros((len(columns), len(columns)))
    upper_indices = np.triu_indices(len(columns))
    covariance[upper_indices] = covariance.T[upper_indices] = moments.upper

    # Counts and hours differ by many orders of magnitude, so standardize the features before solving.
    varying = np.flatnonzero(moments.varies)
    stddev = np.sqrt(covariance[varying, varying])
    correlation = covariance[np.ix_(varying, varying)] / np.outer(stddev, stddev)
    slopes = np.zeros(len(features))
    slopes[varying] = (
        np.linalg.lstsq(
            correlation, covariance[varying, -1] / stddev, rcond=COLLINEARITY_TOLERANCE
        )[0]
        / stddev
    )
    return [float(moments.means[-1] - slopes @ moments.means[:-1]), *slopes.tolist()]
