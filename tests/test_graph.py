import random
from collections import Counter

import pytest

from starcast.operators import graph
from starcast.plans import quality
from tests import brute_force, odd_tables
from tests.frames import bag, make_df


def test_k_core_matches_reference_on_edge_cases(spark, odd_dir):
    expected = brute_force.compute_k_core(odd_tables.build()["ratings"], 5)
    assert bag(quality.dense_rating_core(spark, odd_dir)) == Counter(expected)


@pytest.mark.usefixtures("no_broadcast")
def test_pruning_cascades_along_chain_and_stops_at_k_core(spark):
    core = [
        (user_id, movie_id, 3.0, 0) for user_id in (-1, -2) for movie_id in (-1, 0)
    ] * 2
    chain = [
        (i, i + offset, 3.0, ts) for i in range(4) for offset in (0, 1) for ts in (0, 1)
    ]
    unrated_back_edge = [(3, -1, None, 0)]
    assert bag(
        graph.filter_to_k_core(
            make_df(spark, core + chain + unrated_back_edge), min_partners=2
        )
    ) == Counter(core)


def test_pruning_iteration_reads_only_frontier_buckets(spark, monkeypatch):
    core = [(-1 - user, -movie, 3.0, 0) for user in range(60) for movie in range(60)]
    chain = [(i, i + offset, 3.0, 0) for i in range(8) for offset in (0, 1)]
    edge_counts, original_lookup = [], graph.lookup

    def lookup_spy(df, *args):
        edge_counts.extend([df.count()] if "partner" in df.columns else [])
        return original_lookup(df, *args)

    monkeypatch.setattr(graph, "lookup", lookup_spy)
    assert bag(graph.filter_to_k_core(make_df(spark, core + chain), 2)) == Counter(
        brute_force.compute_k_core(core + chain, 2)
    )
    assert len(edge_counts) == len(chain) and max(edge_counts) < len(core) / 3


def test_k_core_may_be_empty(spark):
    assert (
        graph.filter_to_k_core(
            make_df(spark, [(user_id, 1, 3.0, 0) for user_id in range(9)])
        ).count()
        == 0
    )


def test_connected_components_match_reference_on_edge_cases(spark, odd_dir):
    expected = brute_force.components(odd_tables.build()["ratings"])
    assert bag(quality.rating_graph_components(spark, odd_dir)) == Counter(expected)


def test_connected_components_converge_in_few_iterations_on_long_chains(
    spark, monkeypatch
):
    rng = random.Random(5)
    merge_calls = []
    original_merge = graph._merge_neighbours
    monkeypatch.setattr(
        graph,
        "_merge_neighbours",
        lambda *args, seed: merge_calls.append(seed) or original_merge(*args, seed),
    )
    rows = [(i, i + offset, 3.0, 0) for i in range(200) for offset in (0, 1)]
    rows += [
        (
            rng.randrange(1000, 1300),
            rng.randrange(1000, 1300),
            rng.choice([4.0, 2.0, None]),
            0,
        )
        for _ in range(450)
    ]
    assert bag(graph.find_connected_components(make_df(spark, rows))) == Counter(
        brute_force.components(rows)
    )
    assert len(merge_calls) <= 12
