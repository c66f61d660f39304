"""Jobs must not materialize or shuffle more ratings data than they read."""

import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter
from starcast.plans import inputs, serving, serving_sql
from starcast.storage.scratch import materialize_partitions
from tests.compare import assert_same_table, run_sql


def test_both_drift_fits_use_compressed_ratings_without_timestamps(
    spark, odd_dir, monkeypatch
):
    footers = []
    original_fit_additive = serving.fit_additive

    def fit_additive_spy(df):
        footers.append(
            max(
                map(pq.read_metadata, df.inputFiles()),
                key=lambda footer: footer.num_rows,
            )
        )
        return original_fit_additive(df)

    for module in (inputs, serving):
        monkeypatch.setattr(module, "fit_additive", fit_additive_spy)
    drift = serving.refit_effect_drift(spark, odd_dir)
    assert_same_table(drift.toArrow(), run_sql(serving_sql.REFIT_EFFECT_DRIFT, odd_dir))
    assert [footer.row_group(0).column(0).compression for footer in footers] == [
        "ZSTD",
        "ZSTD",
    ]
    assert not any("ts" in footer.schema.names for footer in footers)


def test_partitioned_write_uses_concurrent_writers_to_avoid_sort(spark, monkeypatch):
    writer_limits = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path):
        writer_limits.append(
            int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
        )
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    partitions = materialize_partitions(
        spark.range(10).selectExpr("id", "int(id % 2) AS part"), "part", ([0], [1])
    )
    assert [sorted(row.id for row in df.collect()) for df in partitions] == [
        [0, 2, 4, 6, 8],
        [1, 3, 5, 7, 9],
    ]
    assert len(writer_limits) == 1 and writer_limits[0] > len(partitions)
