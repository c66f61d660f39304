import numpy as np
import pyarrow as pa
import pytest

from starcast.operators import parcels
from tests.frames import bag


@pytest.mark.parametrize("n_rows", [5_000, 100_000])
def test_high_cardinality_ids_in_24_bit_range_compress_to_about_three_bytes(n_rows):
    table = pa.table(
        {"movie_id": 2**62 + np.random.default_rng(0).integers(2**24, size=n_rows)}
    )
    payload = parcels.pack(table)
    assert parcels.unpack_rows([payload]).equals(table) and len(payload) < 3.3 * n_rows


def test_pack_round_trip_preserves_nulls_and_extreme_values():
    numeric_columns = {
        str(dtype): pa.array([-7, None, 0], dtype)
        for dtype in (pa.int32(), pa.float32(), pa.float64())
    }
    table = pa.table(
        {
            **numeric_columns,
            "id": [-(2**63), None, 2**63 - 1],
            "text": ["", None, "A"],
            "list": [[1.5], None, []],
        }
    )
    for batch in (table, table.slice(1, 1), table.slice(0, 0)):
        assert (
            parcels.unpack_rows([parcels.pack(batch)]).to_pydict() == batch.to_pydict()
        )


def test_sorted_packing_preserves_rows_and_improves_compression(spark):
    columns = "xxhash64(pmod(hash(id), 2000)) AS user_id", "int(id % 2) AS lot"
    df = spark.range(40_000, numPartitions=1).selectExpr(*columns)
    unordered, ordered = (
        dict(parcels.pack_rows(df, "lot", sort_key).collect())
        for sort_key in (None, "user_id")
    )
    for bucket in (0, 1):
        assert parcels.unpack_rows([ordered[bucket]]).equals(
            parcels.unpack_rows([unordered[bucket]]).sort_by("user_id")
        )
        assert len(ordered[bucket]) < len(unordered[bucket]) / 2


def test_repartition_packed_matches_native_partition_assignment(spark):
    df = spark.range(500).selectExpr(
        "nullif(id % 90, 3) AS user_id", "id % 4 / 2D AS rating", "'A' AS genres"
    )
    keys = "user_id", "rating"
    packed = parcels.repartition_packed(df, 7, *keys)
    native = df.repartition(7, *keys)
    assert bag(packed.selectExpr("*", "spark_partition_id()")) == bag(
        native.selectExpr("*", "spark_partition_id()")
    )
