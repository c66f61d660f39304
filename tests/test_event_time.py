"""Test sliding windows and sessions on synthetic batches: state eviction, late events, failures and restarts."""

import random
from collections import Counter
from datetime import timedelta

import pytest

from starcast.plans import live, live_sql
from starcast.sources.tables import SCHEMAS
from starcast.storage import merge_table
from starcast.streaming.popularity import SlidingPopularity, WindowConfig
from starcast.streaming.receipts import SeenIdStore
from starcast.streaming.sessions import RatingSessions, aggregate_partial_sessions
from tests import odd_tables
from tests.compare import assert_same_table, run_sql
from tests.faults import stop_before_commit
from tests.frames import bag, make_df

START = int(odd_tables.BASE_TIME.timestamp())
HOUR = 3600
DAY = 86_400


def make_event(event_id, user_id, event_offset, arrival_offset, rating=3.0, movie_id=1):
    return (
        event_id,
        user_id,
        movie_id,
        rating,
        START + event_offset,
        odd_tables.BASE_TIME + timedelta(seconds=arrival_offset),
    )


def make_batch_df(spark, *events):
    return make_df(spark, events, SCHEMAS["rating_feed"])


def generate_out_of_order_feed():
    """Return a week of events in arrival order. Many are late, and some are future-dated to simulate clock skew."""
    rng = random.Random(3)
    delays = [0, 0, 0, 1800, 1801, -5 * HOUR, DAY, DAY + 1, 3 * DAY, 400 * DAY]
    ratings = [None, 1.5, 4.0]
    return [
        make_event(
            i,
            rng.choice([1, 1, 1, 2, i]),
            i * 600 - rng.choice(delays),
            i * 600,
            rng.choice(ratings),
            i % 3,
        )
        for i in range(1000)
    ]


@pytest.mark.parametrize(
    ("job", "statement", "table"),
    [
        (live.stream_sliding_popularity, live_sql.SLIDING_POPULARITY, "windows"),
        (live.stream_rating_sessions, live_sql.RATING_SESSIONS, "sessions"),
    ],
    ids=["windows", "sessions"],
)
def test_result_is_unaffected_by_failures_duplicates_and_out_of_order_files(
    spark, tmp_path, monkeypatch, job, statement, table
):
    monkeypatch.setattr(merge_table, "MAX_PENDING_CHANGES", 2)
    events = generate_out_of_order_feed()
    data_path = tmp_path / "data"
    output_dir = str(tmp_path / "output")
    data_dir = odd_tables.write(data_path, {"rating_feed": events[:300]})
    assert_same_table(
        job(spark, data_dir, output_dir).toArrow(), run_sql(statement, data_dir)
    )
    for batch, failing_table in (
        (events[600:] + events[:50], table),
        (events[250:700], "state"),
    ):
        odd_tables.append_table_file(data_path, "rating_feed", batch)
        with stop_before_commit(f"{output_dir}/{failing_table}"):
            job(spark, data_dir, output_dir)
    assert_same_table(
        job(spark, data_dir, output_dir).toArrow(), run_sql(statement, data_dir)
    )
    if table == "windows":
        late_events_df = SlidingPopularity(spark, output_dir).late_events()
        assert_same_table(
            late_events_df.toArrow(), run_sql(live_sql.LATE_EVENTS, data_dir)
        )


def test_window_is_evicted_as_soon_as_allowed_lateness_expires(spark, tmp_path):
    job = SlidingPopularity(
        spark, str(tmp_path), WindowConfig(length=20, slide=10, patience=100)
    )
    job.apply(
        make_batch_df(
            spark,
            make_event(1, 1, 5, 105),
            make_event(2, 1, 5, 105.000001),
            make_event(3, 1, 0, 109, rating=None),
        ),
        0,
    )
    assert bag(job.state().open) == Counter(
        (START + offset, 1, 1, 3.0, 1) for offset in (-10, 0)
    )

    job.apply(make_batch_df(spark, make_event(4, 1, 0, 110, rating=None)), 1)
    assert [row.window_start for row in job.state().open.collect()] == [START]
    job.apply(make_batch_df(spark, make_event(5, 1, 5, 5000)), 2)
    assert job.state().open.isEmpty()
    assert bag(job.result()) == Counter(
        (START + offset, 1, 1, 3.0, 2) for offset in (-10, 0)
    )


def test_idle_session_times_out_and_late_event_merges_closed_sessions(spark, tmp_path):
    def collect_sessions(df):
        return sorted(
            (row.user_id, row.start_ts - START, row.end_ts - START, row.n_rows)
            for row in df.collect()
        )

    job = RatingSessions(spark, str(tmp_path))
    job.apply(
        make_batch_df(spark, make_event(1, 1, 0, 0), make_event(2, 1, HOUR, HOUR)), 0
    )
    assert (
        collect_sessions(job.closed.read()),
        collect_sessions(job.state().open),
    ) == ([(1, 0, 0, 1)], [(1, HOUR, HOUR, 1)])

    job.apply(make_batch_df(spark, make_event(3, 2, DAY, DAY)), 1)
    assert collect_sessions(job.state().open) == [(2, DAY, DAY, 1)]
    sessions_before = collect_sessions(job.result())
    late_batch_df = make_batch_df(spark, make_event(4, 1, 1800, DAY))
    with stop_before_commit(f"{tmp_path}/sessions"):
        job.apply(late_batch_df, 2)
    assert collect_sessions(job.result()) == sessions_before
    job.apply(late_batch_df, 2)
    assert (
        collect_sessions(job.closed.read()),
        collect_sessions(job.state().open),
    ) == ([(1, 0, HOUR, 3)], [(2, DAY, DAY, 1)])


def test_partial_aggregation_reduces_skewed_user_to_few_rows_per_hour(spark):
    ratings_df = spark.range(200_000).selectExpr(
        "1L AS user_id", "3D AS rating", f"id % {DAY} AS ts"
    )
    assert aggregate_partial_sessions(ratings_df, 1800).count() == 48


def test_seen_id_store_prunes_day_partitions_and_ignores_earlier_attempts_of_same_batch(
    spark, tmp_path
):
    store, (old_event, recent_event, new_event) = SeenIdStore(spark, str(tmp_path)), (
        make_event(i, 1, 0, i * DAY) for i in (0, 9, 10)
    )
    store.record(make_batch_df(spark, old_event, recent_event), 0)
    store.record(make_batch_df(spark, new_event), 1)
    for path in (tmp_path / f"day={START // DAY}").glob("*.parquet"):
        path.write_text("deliberately unreadable")
    assert [
        row.event_id
        for row in store.first_deliveries(
            make_batch_df(spark, recent_event, new_event, new_event), 1
        ).collect()
    ] == [10]
