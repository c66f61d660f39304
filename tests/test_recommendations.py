import random
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from starcast.models import recommend
from starcast.models.additive import AdditiveModel, Recipe
from starcast.models.evaluation import evaluate_recommendations
from starcast.operators import similarity, similarity_tiles
from starcast.plans import serving, serving_sql
from starcast.sources.tables import read_table
from tests import odd_tables
from tests.compare import assert_same_table, run_sql
from tests.frames import make_df, count_shuffled_rows


@pytest.mark.parametrize("hot_ratings", [24, 1000])
@pytest.mark.parametrize("tile_ratings", [150, 450])
def test_similarity_is_exact_with_small_tiles_and_batches(
    spark, odd_dir, monkeypatch, tile_ratings, hot_ratings
):
    monkeypatch.setattr(similarity, "TILE_RATINGS", tile_ratings)
    monkeypatch.setattr(similarity, "HOT_MOVIE_RATINGS", hot_ratings)
    monkeypatch.setattr(similarity_tiles, "PRODUCTS_PER_STEP", 40)
    assert_same_table(
        serving.similar_movies(spark, odd_dir).toArrow(),
        run_sql(serving_sql.SIMILAR_MOVIES, odd_dir),
    )


def test_dense_ratings_yield_bounded_candidates_and_balanced_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(similarity, "TILE_PRODUCTS", 250_000)
    monkeypatch.setattr(similarity_tiles, "PRODUCTS_PER_STEP", 20_000)
    rng, captured = random.Random(3), {}
    for name, func in (
        (name, getattr(similarity, name)) for name in ("_tiles", "_best_in_tiles")
    ):
        monkeypatch.setattr(
            similarity,
            name,
            lambda *args, name=name, func=func: captured.setdefault(name, func(*args)),
        )
    rows = [
        (user, movie, rng.randrange(1, 11) / 2, 0)
        for user in range(20)
        for movie in range(600)
    ]
    data_dir = odd_tables.write(tmp_path, {"ratings": rows})
    assert_same_table(
        serving.similar_movies(spark, data_dir).toArrow(),
        run_sql(serving_sql.SIMILAR_MOVIES, data_dir),
    )

    n_blocks = captured["_tiles"].select("block").distinct().count()
    assert n_blocks == 5 and captured["_best_in_tiles"].count() <= 600 * n_blocks * 10
    partition_sizes = [
        size
        for _, size in captured["_tiles"]
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert len(partition_sizes) == 15 and max(partition_sizes) < 1.5 * np.mean(
        partition_sizes
    )


def test_ratings_are_not_replicated_per_tile(spark, configure):
    configure("spark.sql.adaptive.enabled", "false")
    entries = spark.range(600).selectExpr(
        "id % 10 AS user_id", "id DIV 10 AS movie_id", "1D value", "false is_hot"
    )
    tiles = similarity._tiles(entries, 4)
    assert tiles.collect() and count_shuffled_rows(tiles) == 0


def test_nearest_movies_supports_minimum_of_one_common_user(spark):
    ratings = make_df(spark, [(1, 10, 5.0, 0), (1, 20, 4.0, 0), (1, 30, 1.0, 0)])
    neighbors = sorted(
        map(tuple, similarity.find_nearest_movies(ratings, min_common=1).collect())
    )
    assert neighbors == [
        pytest.approx((10, 1, 20, 1, 1)),
        pytest.approx((20, 1, 10, 1, 1)),
    ]


def test_similarity_includes_all_ratings_from_heavy_users(spark, tmp_path):
    rng = random.Random(2)
    rows = [
        (user, movie, rng.randrange(1, 11) / 2, 0)
        for user in range(4)
        for movie in range(60)
    ]
    rows += [
        (user, movie, rng.randrange(1, 11) / 2, 0)
        for user in range(4, 30)
        for movie in rng.sample(range(60), 4)
    ]
    data_dir = odd_tables.write(tmp_path, {"ratings": rows})
    expected = run_sql(serving_sql.SIMILAR_MOVIES, data_dir)
    assert 5 in expected["common_users"].to_pylist()
    assert_same_table(serving.similar_movies(spark, data_dir).toArrow(), expected)


@pytest.mark.usefixtures("no_broadcast")
def test_additive_recommendations_are_exact_across_pages(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(recommend, "PAGE_SIZE", 4)
    expected = run_sql(serving_sql.RECOMMENDED_MOVIES, odd_dir)
    assert_same_table(serving.recommend_top_movies(spark, odd_dir).toArrow(), expected)


def test_latent_recommendations_materialize_one_row_per_user_across_pages(
    spark, monkeypatch
):
    rng = np.random.default_rng(5)
    user_factors = rng.normal(size=(40, 2))
    movie_factors = rng.normal(size=(60, 2))
    effects = rng.integers(3, size=60) / 2
    # With a zero user vector, about a third of the movies tie for the top rank.
    user_factors[0] = 0
    rated = {
        (user, int(movie))
        for user in range(40)
        for movie in rng.choice(60, 58 if user == 1 else 5, False)
    }

    def make_vector_df(key, matrix):
        df = make_df(
            spark,
            [(i, *row) for i, row in enumerate(matrix)],
            f"{key} bigint, x double, y double",
        )
        return df.selectExpr(key, "array(x, y) AS vector")

    effect_tables = {
        key: make_df(spark, enumerate(values), f"{key} bigint, effect double")
        for key, values in (("movie_id", effects), ("user_id", np.zeros(40)))
    }
    baseline = AdditiveModel(
        3.0, len(rated), Recipe.of(effect_tables).terms, effect_tables
    )
    model = SimpleNamespace(baseline=baseline, rank=2)
    model.users, model.movies = make_vector_df("user_id", user_factors), make_vector_df(
        "movie_id", movie_factors
    )
    movies = make_df(
        spark,
        [(movie, None, None) for movie in range(60)],
        "movie_id bigint, title string, genres string",
    )
    captured = []
    original_materialize = recommend.materialize
    monkeypatch.setattr(
        recommend,
        "materialize",
        lambda df: captured.append(original_materialize(df)) or captured[-1],
    )
    monkeypatch.setattr(recommend, "PAGE_SIZE", 1)
    recommendations = recommend.recommend_latent(
        model, make_df(spark, [(*pair, 3.0, 0) for pair in rated]), movies, k=3
    )

    expected = []
    for user, scores in enumerate(user_factors @ movie_factors.T + effects):
        unrated = [
            movie
            for movie in np.argsort(-scores, kind="stable")
            if (user, movie) not in rated
        ]
        expected += [
            (user, rank, movie, 3 + scores[movie])
            for rank, movie in enumerate(unrated[:3], 1)
        ]
    np.testing.assert_allclose(sorted(recommendations.collect()), expected)
    assert max(df.count() for df in captured if "user_id" in df.columns) == len(
        user_factors
    )


def test_recommendation_metrics_count_only_eligible_relevant_movies(spark):
    recommendations = make_df(
        spark, [(1, 10), (1, 11), (2, 10), (3, 12)], "user_id bigint, movie_id bigint"
    )
    train = make_df(spark, [(1, 30, 2.0, 0), (1, 20, None, 0), (4, 10, 5.0, 0)])
    positives = [
        (1, 10, 4.0, 0),
        (1, 10, 5.0, 1),
        (1, 20, 4.5, 0),
        (1, 30, 5.0, 0),
        (2, 11, 4.0, 0),
        (4, 10, 5.0, 0),
    ]
    test = make_df(spark, [*positives, (2, 10, 3.5, 0), (3, 12, None, 0)])
    expected = {"n_users": 2, "hit_rate": 0.5, "recall": 0.25, "movies_listed": 3}
    assert (
        evaluate_recommendations(recommendations, train, test).first().asDict()
        == expected
    )
