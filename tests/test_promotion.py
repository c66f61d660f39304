from starcast.plans import serving
from tests import odd_tables

TABLES = {
    "ratings": [(user, 1, 2.0, 0) for user in range(20)],
    "movies": [(1, "Old (1960)", "Caper")],
    "movie_updates": [(1, 2, "New (1969)", "Farce", odd_tables.BASE_TIME)],
    "score_requests": [(1, 0, 2, 0)],
}


def test_keeps_current_model_without_evaluation_data(spark, tmp_path):
    scores = serving.retrain_and_promote(
        spark, odd_tables.write(tmp_path, TABLES | {"rating_feed": []})
    )
    assert sorted(scores.collect()) == [
        ("candidate", 20, 0, 0, None, False),
        ("current", 20, 0, 0, None, True),
    ]
