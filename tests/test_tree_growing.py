"""Test that trees trained on packed row blocks match those MLlib trains on the same data and seed."""

import json

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array
from starcast.models import tree_lots

FEATURES = {
    "smooth": "pmod(xxhash64(id, 1), 100000) / 50000 - 1",
    "mostly_zero": "if(id % 3 = 0, pmod(xxhash64(id, 2), 200) - 100, 0)",
    "few_values": "id % 7",
    "mirrored": "-(id % 7)",
    "constant": "3",
    "zero": "0",
    "far_apart": "if(id % 11 = 0, -1e9, id % 90)",
}


def generate_training_df(spark, n_rows):
    """Return weighted half-star ratings in unevenly sized partitions; the rating is constant where few_values is 0."""
    ids_df = spark.range(n_rows).repartition(5, "id").sortWithinPartitions("id")
    features_df = ids_df.selectExpr(
        "id", *(f"float({sql}) AS {name}" for name, sql in FEATURES.items())
    )
    rating_expr = "if(few_values = 0, 0.5D, round(5 + 2 * smooth + mostly_zero / 80 + pmod(xxhash64(id), 3)) / 2D) AS rating"
    return features_df.selectExpr(
        rating_expr, "if(id % 13 = 0, 4L, 1L) AS weight", *FEATURES
    )


def assert_same_model(df, ensemble, estimator):
    """Assert that feature importances and per-row predictions match MLlib's, and return the MLlib-scored DataFrame."""
    df = df.withColumn("inputs", array(*FEATURES)).withColumn(
        "features", array_to_vector("inputs")
    )
    mllib_model = estimator.setParams(labelCol="rating", weightCol="weight").fit(df)
    np.testing.assert_allclose(
        ensemble.importances(), mllib_model.featureImportances.toArray(), atol=1e-12
    )
    scored_df = mllib_model.transform(df)
    predictions = scored_df.select(
        ensemble.prediction("inputs"), "prediction"
    ).toArrow()
    np.testing.assert_allclose(predictions[0], predictions[1], rtol=1e-12)
    return scored_df


def test_bins_remain_monotonic_with_heavily_weighted_sample():
    values = np.arange(1.0, 10_001)
    weights = np.ones(10_000)
    weights[100] = 1_000_000
    (bins,) = tree_lots.bin_features(
        [values],
        [
            tree_lots._compute_quantile_bounds(
                values, weights, 12_000, tree_lots.MAX_BINS
            )
        ],
    )
    assert (np.diff(bins.astype(int)) >= 0).all() and bins[-1] >= tree_lots.MAX_BINS
