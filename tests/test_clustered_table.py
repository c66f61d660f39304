"""Test that range reads of a clustered table match a filtered full scan while skipping most files."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from starcast.plans import maintenance
from starcast.storage.clustered import ClusteredTable
from tests.compare import assert_same_table
from tests.faults import stop_before_commit
from tests.frames import bag, make_df

QUARTER_SECONDS = 90 * 86_400


def compute_mean_scan_fractions(arrow_table):
    """Return the mean fraction of rows scanned when filtering on a row's movie, its trailing quarter, and both."""
    pdf = arrow_table.to_pandas()
    scan_fractions = np.zeros(3)
    for _, file_pdf in pdf.groupby("file_no"):
        movie_mask = pdf.movie_id.between(
            file_pdf.movie_id.min(), file_pdf.movie_id.max()
        )
        time_mask = pdf.ts.between(
            file_pdf.ts.min(), file_pdf.ts.max() + QUARTER_SECONDS
        )
        scan_fractions += (
            np.mean([movie_mask, time_mask, movie_mask & time_mask], axis=1)
            * len(file_pdf)
            / len(pdf)
        )
    return scan_fractions


def test_range_reads_of_sample_ratings_skip_files_and_match_full_scan(
    spark, medium_dir, tmp_path
):
    arrow_table = maintenance.range_readable_ratings(
        spark, medium_dir, str(tmp_path)
    ).toArrow()
    assert_same_table(
        arrow_table.drop_columns("file_no"),
        pq.read_table(f"{medium_dir}/ratings.parquet"),
    )
    assert (compute_mean_scan_fractions(arrow_table) < [0.2, 0.3, 0.05]).all()

    table = ClusteredTable(spark, str(tmp_path))
    rows = [tuple(row.values()) for row in arrow_table.to_pylist()]
    file_row_counts = Counter(row[4] for row in rows)
    assert len(table.scan().inputFiles()) == len(file_row_counts) < len(rows) / 500
    assert (
        dict(table.manifest().select("file_no", "n_rows").collect()) == file_row_counts
    )
    _, movie_id, _, ts, _ = rows[len(rows) // 3]
    for movie_range, ts_range in (
        ((movie_id,) * 2, (ts - QUARTER_SECONDS, ts)),
        (maintenance.UNBOUNDED_RANGE, (ts, ts)),
    ):
        result = table.read(movie_id=movie_range, ts=ts_range)
        expected = (
            row
            for row in rows
            if movie_range[0] <= row[1] <= movie_range[1]
            and ts_range[0] <= row[3] <= ts_range[1]
        )
        assert bag(result.rows) == Counter(expected)
        n_scanned = sum(
            pq.read_metadata(path.removeprefix("file:")).num_rows
            for path in result.rows.inputFiles()
        )
        assert len(
            result.rows.inputFiles()
        ) == result.n_files and result.cost == pytest.approx(n_scanned / len(rows))
        assert result.cost < 0.2
    assert maintenance.read_rating_range(
        spark, str(tmp_path), times=(ts, ts - 1)
    ).isEmpty()


def test_skewed_movie_gets_dedicated_files(spark, tmp_path):
    movie_id_expr = "if(id % 3 = 0, 500, pmod(xxhash64(id), 1000)) AS movie_id"
    table = ClusteredTable(spark, str(tmp_path))
    table.write(
        spark.range(50_000).selectExpr(movie_id_expr, "id * 7000 AS ts"),
        "movie_id",
        "ts",
    )
    arrow_table = table.scan().toArrow()
    assert (compute_mean_scan_fractions(arrow_table) < [0.3, 0.4, 0.1]).all()
    assert max(Counter(arrow_table["file_no"].to_pylist()).values()) < 1500


def test_empty_table_is_readable_and_unchanged_until_next_write_commits(
    spark, tmp_path
):
    table = ClusteredTable(spark, str(tmp_path))
    ratings_df = make_df(spark, [(1, 2**63 - 1, None, -1)] * 3)
    table.write(make_df(spark, []), "movie_id", "ts")
    with stop_before_commit(str(tmp_path)):
        table.write(ratings_df, "movie_id", "ts")
    assert table.scan().isEmpty() and table.read(ts=(-1, -1))[1:] == (0, 0.0)
    table.write(ratings_df, "movie_id", "ts")
    assert bag(table.read(ts=(-1, -1)).rows.drop("file_no")) == bag(ratings_df)
