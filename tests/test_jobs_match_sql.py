"""Check each job with an exact result against its reference SQL, on typical and edge-case tables.

The edge-case tables are also run with broadcast joins disabled, as happens at cluster scale, and
checked against ``plain_reports``, which shares no code with the library or its SQL.
"""

from concurrent.futures import ThreadPoolExecutor
from contextvars import Context
from threading import Lock

import pyarrow as pa
import pytest

from starcast.operators.splits import three_way_split
from starcast.plans import (
    diagnostics,
    diagnostics_sql,
    effects,
    effects_sql,
    exploration,
    exploration_sql,
    features,
    features_sql,
    history,
    history_sql,
    inputs,
    live,
    live_sql,
    maintenance,
    maintenance_sql,
    quality,
    quality_sql,
    selection,
    selection_sql,
    serving,
    serving_sql,
    splitting,
    splitting_sql,
    tuning,
    tuning_sql,
)
from tests import plain_reports
from tests.compare import assert_same_table, run_sql

SQL_BY_JOB = {
    splitting.stratified_split: splitting_sql.STRATIFIED_SPLIT,
    splitting.covered_holdout: splitting_sql.COVERED_HOLDOUT,
    splitting.holdout_returned_rows: splitting_sql.HOLDOUT_RETURNED_ROWS,
    splitting.three_way_split: splitting_sql.THREE_WAY_SPLIT,
    splitting.split_balance_report: splitting_sql.SPLIT_BALANCE_REPORT,
    features.enrich_ratings: features_sql.ENRICHED_RATINGS,
    features.rating_calendar: features_sql.RATING_CALENDAR,
    features.movie_release_years: features_sql.MOVIE_RELEASE_YEARS,
    features.unsplit_rating_features: features_sql.UNSPLIT_RATING_FEATURES,
    features.rating_features: features_sql.RATING_FEATURES,
    exploration.development_overview: exploration_sql.DEVELOPMENT_OVERVIEW,
    exploration.development_preview: exploration_sql.DEVELOPMENT_PREVIEW,
    exploration.grouped_sample: exploration_sql.GROUPED_SAMPLE,
    exploration.rating_profile: exploration_sql.RATING_PROFILE,
    exploration.group_mean_per_row: exploration_sql.GROUP_MEAN_PER_ROW,
    exploration.explore_feature_trends: exploration_sql.FEATURE_TRENDS,
    exploration.rating_trend_band: exploration_sql.RATING_TREND_BAND,
    exploration.feature_correlations: exploration_sql.FEATURE_CORRELATIONS,
    exploration.genre_label_profile: exploration_sql.GENRE_LABEL_PROFILE,
    quality.rating_quality_audit: quality_sql.RATING_QUALITY_AUDIT,
    effects.fit_plain_effects: effects_sql.PLAIN_EFFECTS,
    effects.fit_count_effects: effects_sql.COUNT_EFFECTS,
    effects.backfit_effects: effects_sql.BACKFITTED_EFFECTS,
    effects.shrinkage_by_support: effects_sql.SHRINKAGE_BY_SUPPORT,
    selection.compare_models: selection_sql.MODEL_COMPARISON,
    selection.model_gain_significance: selection_sql.MODEL_GAIN_SIGNIFICANCE,
    selection.count_models_from_train: selection_sql.COUNT_MODELS_FROM_TRAIN,
    selection.factor_subset_search: selection_sql.FACTOR_SUBSET_ERRORS,
    selection.factor_order_search: selection_sql.FACTOR_ORDER_ERRORS,
    tuning.lambda_sweep: tuning_sql.LAMBDA_SWEEP,
    tuning.cross_validate_lambda: tuning_sql.CROSS_VALIDATED_LAMBDAS,
    tuning.final_validation: tuning_sql.FINAL_VALIDATION,
    tuning.explain_validation_predictions: tuning_sql.EXPLAINED_VALIDATION_PREDICTIONS,
    tuning.refit_on_development: tuning_sql.REFIT_ON_DEVELOPMENT,
    diagnostics.predict_test_ratings: diagnostics_sql.TEST_PREDICTIONS,
    diagnostics.regularized_model_rmse: diagnostics_sql.TRAIN_AND_TEST_ERRORS,
    diagnostics.error_by_segment: diagnostics_sql.ERROR_BY_SEGMENT,
    diagnostics.prediction_calibration: diagnostics_sql.PREDICTION_CALIBRATION,
    diagnostics.fallback_audit: diagnostics_sql.FALLBACK_AUDIT,
    diagnostics.learning_curve: diagnostics_sql.LEARNING_CURVE,
    diagnostics.yearly_backtest: diagnostics_sql.YEARLY_BACKTEST,
    serving.publish_rating_model: serving_sql.PUBLISHED_MODEL,
    serving.score_request_batch: serving_sql.SCORED_REQUESTS,
    serving.fold_in_new_users: serving_sql.NEW_USER_EFFECTS,
    serving.retrain_and_promote: serving_sql.PROMOTION_TRIAL,
    serving.refit_effect_drift: serving_sql.REFIT_EFFECT_DRIFT,
    serving.recommend_top_movies: serving_sql.RECOMMENDED_MOVIES,
    serving.top_movies_per_genres: serving_sql.TOP_MOVIES_PER_GENRES,
    serving.similar_movies: serving_sql.SIMILAR_MOVIES,
    maintenance.merge_rating_feed: maintenance_sql.CURRENT_RATINGS,
    maintenance.merge_movie_updates: maintenance_sql.CURRENT_CATALOGUE,
    live.stream_enrich_feed: live_sql.FEED_FEATURES,
    live.stream_user_activity: live_sql.USER_ACTIVITY,
    live.stream_movie_effects: live_sql.MOVIE_EFFECTS,
    live.stream_feature_profile: live_sql.FEED_PROFILE,
    live.stream_daily_rmse: live_sql.DAILY_ERRORS,
    live.stream_online_model: live_sql.ONLINE_PREDICTIONS,
    live.stream_sliding_popularity: live_sql.SLIDING_POPULARITY,
    live.stream_rating_sessions: live_sql.RATING_SESSIONS,
    history.point_in_time_catalogue: history_sql.EVENTS_WITH_VERSIONS,
    history.movie_trailing_mean: history_sql.TRAILING_MEANS,
    quality.repeated_title_audit: quality_sql.REPEATED_TITLES,
}


@pytest.fixture(scope="module")
def shuffling_spark(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="module")
def results(request):
    """Run the selected jobs concurrently, since each mostly waits on tiny stages, with a shared split cache."""
    split_cache, lock = {}, Lock()

    def get_cached_split(df):
        with lock:
            cache_key = df.sparkSession, frozenset(df.inputFiles())
            if cache_key not in split_cache:
                # Use a separate context so the split outlives the job that first requested it.
                split_cache[cache_key] = Context().run(three_way_split, df)
            return split_cache[cache_key]

    def run_job(job, session, data_dir):
        return job(session, data_dir).toArrow()

    selected = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    cases = dict.fromkeys(
        (case["job"], case["session"], case["tables"]) for case in selected
    )
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(6) as pool:
        patch.setattr(inputs, "three_way_split", get_cached_split)
        yield {
            case: pool.submit(run_job, case[0], *map(request.getfixturevalue, case[1:]))
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("session", "tables"),
    [("spark", "small_dir"), ("spark", "odd_dir"), ("shuffling_spark", "odd_dir")],
)
@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(request, results, job, session, tables):
    expected = run_sql(SQL_BY_JOB[job], request.getfixturevalue(tables))
    assert_same_table(results[job, session, tables].result(), expected)


@pytest.mark.parametrize(("session", "tables"), [("spark", "odd_dir")])
@pytest.mark.parametrize(
    "job",
    [job for job in SQL_BY_JOB if hasattr(plain_reports, job.__name__)],
    ids=lambda job: job.__name__,
)
def test_job_matches_python_reference(results, job, session, tables):
    result = results[job, session, tables].result()
    expected = [
        dict(zip(result.column_names, row, strict=True))
        for row in getattr(plain_reports, job.__name__)()
    ]
    assert_same_table(result, pa.Table.from_pylist(expected, result.schema))
