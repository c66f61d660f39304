from collections import Counter
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from starcast.models.fitting import fit_additive
from starcast.operators import upserts
from starcast.plans import maintenance, maintenance_sql, serving, serving_sql
from starcast.session import run_in_parallel
from starcast.sources.tables import read_table
from starcast.storage import files, merge_table, scratch, versions
from starcast.storage.merge_table import MergeOnReadTable, add_up
from starcast.storage.versions import VersionedDirectory
from tests.compare import assert_same_table, run_sql
from tests.faults import stop_before_commit
from tests.frames import bag, make_df, count_shuffled_rows


@pytest.fixture(scope="module")
def model(spark):
    ratings = make_df(spark, [(1, 10, 5.0, 0), (2, 10, 3.0, 0), (2, 20, 1.0, 0)])
    return fit_additive(ratings, lam=1, factors=("movie_id", "user_id"))


def test_scratch_tables_persist_in_checkpoint_dir_until_discarded(spark):
    scratch_df = scratch.materialize(spark.range(3))
    data_file = Path(urlparse(scratch_df.inputFiles()[0]).path)
    assert data_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    scratch.discard(spark.read.parquet(str(data_file.parent)))
    assert data_file.exists()
    scratch.discard(scratch_df)
    assert not data_file.exists()


def test_job_deletes_its_scratch_tables_not_referenced_by_result(spark):
    scratch_dfs = [scratch.materialize(spark.range(1))]

    @scratch.frees_scratch
    def run_job():
        scratch_dfs.extend(
            run_in_parallel(
                spark, scratch.materialize, [spark.range(2), spark.range(3)]
            )
        )
        return scratch_dfs[-1].filter("id > 0")

    assert run_job().count() == 2
    assert [Path(urlparse(df.inputFiles()[0]).path).exists() for df in scratch_dfs] == [
        True,
        False,
        True,
    ]


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_dir(cluster_session)


def test_readers_see_only_committed_versions(spark, tmp_path):
    versioned_dir = VersionedDirectory(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        versioned_dir.current()
    versioned_dir.publish({"numbers": spark.range(2)})
    with stop_before_commit(str(tmp_path)):
        versioned_dir.publish({"numbers": spark.range(3)})
    assert versioned_dir.read("numbers").count() == 2
    versioned_dir.publish({"numbers": spark.range(4)})
    assert versioned_dir.read("numbers").count() == 4


def test_commit_lists_only_latest_page_of_commit_markers(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versions, "COMMITS_PER_PAGE", 3)
    versioned_dir = VersionedDirectory(spark, str(tmp_path))
    list_calls = []
    original_list_names = files.list_names
    monkeypatch.setattr(
        files,
        "list_names",
        lambda *args: list_calls.append(args) or original_list_names(*args),
    )
    for batch_id in range(20):
        list_calls.clear()
        assert not versioned_dir.has_batch(batch_id)
        with versioned_dir.new_version(versions.format_batch_label(batch_id)):
            assert len(list_calls) == 2
    assert [version.number for version in versioned_dir.versions()] == list(
        range(20)
    ) and versioned_dir.has_batch(4)


@pytest.mark.usefixtures("no_broadcast")
def test_merge_on_read_shuffles_changes_but_not_snapshot(spark, configure, tmp_path):
    configure("spark.sql.adaptive.enabled", "false")
    table = MergeOnReadTable(
        spark, str(tmp_path / "a folder"), "id bigint, n bigint", ["id"], add_up("n")
    )
    table.initialize(spark.range(50_000).selectExpr("id", "1L AS n"))
    table.upsert(spark.range(49_990, 50_010).selectExpr("int(id) AS id", "1L AS n"))
    merged_df = table.read()
    assert Counter(n for _, n in merged_df.collect()) == {1: 50_000, 2: 10}
    assert 0 < count_shuffled_rows(merged_df) <= 100

    table.compact()
    assert bag(table.read()) == bag(merged_df)
    assert table.obsolete_paths() == [
        VersionedDirectory(spark, table.folder).versions()[0].path
    ]


def test_merge_table_applies_each_batch_once_across_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(merge_table, "MAX_PENDING_CHANGES", 2)
    schema = "key string, n bigint"
    table = MergeOnReadTable(spark, str(tmp_path), schema, ["key"], add_up("n"))
    assert table.read().count() == 0
    table.initialize(make_df(spark, [("old", 1), ("old", 1), (None, 1)], schema))
    table.initialize(make_df(spark, [("ignored", 1)], schema))
    for batch_id in (0, 0, 1, 0, 2):
        table.upsert(make_df(spark, [(None, 10), ("new", 10)], schema), batch_id)
    assert dict(table.read().collect()) == {"old": 2, None: 31, "new": 30}
    labels = [
        version.label for version in VersionedDirectory(spark, str(tmp_path)).versions()
    ]
    assert labels == ["snapshot", "batch-0", "batch-1", "snapshot", "batch-2"]


def test_rating_upserts_are_atomic_idempotent_and_order_independent(
    spark, odd_dir, tmp_path
):
    history_df, feed_df = (
        read_table(spark, odd_dir, name) for name in ("ratings", "rating_feed")
    )
    table = upserts.open_current_ratings_table(spark, str(tmp_path))
    upserts.upsert_rating_feed(
        table,
        history_df,
        feed_df.filter("received_at > TIMESTAMP '2025-02-07'"),
        days_per_commit=1,
    )
    rows_before_failure = bag(table.read())
    with stop_before_commit(str(tmp_path)):
        maintenance.merge_rating_feed(spark, odd_dir, str(tmp_path))
    assert bag(table.read()) == rows_before_failure
    merged_df = maintenance.merge_rating_feed(spark, odd_dir, str(tmp_path))
    assert_same_table(
        merged_df.toArrow(), run_sql(maintenance_sql.CURRENT_RATINGS, odd_dir)
    )


def test_merge_movie_updates_is_idempotent(spark, odd_dir, tmp_path):
    first_run, second_run = (
        bag(maintenance.merge_movie_updates(spark, odd_dir, str(tmp_path)))
        for _ in range(2)
    )
    assert first_run == second_run


def test_scoring_after_fold_in_uses_all_four_effects(spark, odd_dir, tmp_path):
    assert serving.fold_in_new_users(spark, odd_dir, str(tmp_path)).count() > 0
    scored_df = serving.score_request_batch(spark, odd_dir, model_dir=str(tmp_path))
    assert_same_table(
        scored_df.toArrow(), run_sql(serving_sql.SCORED_REQUESTS, odd_dir)
    )
