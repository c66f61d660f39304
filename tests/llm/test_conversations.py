"""Tests for conversation repair against a reference implementation. All chat turns here are synthetic."""

import random
import re
from collections import defaultdict
from functools import partial
from itertools import product

import pyarrow.parquet as pq
import pytest

from starcast.llm import edit_lattice, jobs
from starcast.llm.auction import Arc, Auction
from starcast.llm.conversations import (
    repair_conversations,
    build_repair_report,
    get_repaired_turns,
)
from starcast.llm.edit_lattice import (
    END,
    NON_TERMINAL_STATES,
    START,
    EditCosts,
    cheapest_edits,
    find_segment_paths,
    find_boundary_states,
)
from tests.frames import make_df
from tests.llm import plain_repair
from tests.llm.samples import with_conflicting_columns

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ROLES = (
    "user",
    "assistant",
    "user",
    "assistant",
    "system",
    "tool",
    "agent",
    "User",
    "",
    None,
)


def audit_of(shape, entry=START, exit=END, costs=EditCosts()):
    return "".join(arc.label for arc in cheapest_edits(shape, entry, exit, costs))


def reference_audit(shape):
    violations = [
        "blank" if letter == "-" else "truncated" if letter.isupper() else None
        for letter in shape
    ]
    return plain_repair.find_min_cost_repair(
        [(0, letter.lower(), "") for letter in shape], violations
    )[1]


def generate_turns(rng, conv_id, n_rows):
    texts = (
        None,
        "",
        " \t\n",
        "Yes.",
        "Why? \n",
        "No!",
        "and then",
        "\xa0",
        "Done.\xa0",
        "🎬",
    )
    for i in range(n_rows):
        turn = rng.choice([i, i, i, 2 * i, None, -i])
        yield conv_id, turn, rng.choice(ROLES), rng.choice(
            [rng.choice(texts), f"Line {rng.randrange(n_rows)}."]
        )


def reference_reports(rows):
    grouped = defaultdict(list)
    for conv_id, turn, role, text in rows:
        grouped[conv_id].append((turn, role or "", text or ""))
    return {
        conv_id: plain_repair.build_report(turns) for conv_id, turns in grouped.items()
    }


def collect_by_id(report):
    rows = report.collect()
    assert len({row.conv_id for row in rows}) == len(rows)
    return {row.conv_id: tuple(row)[1:] for row in rows}


@pytest.mark.parametrize("seed", range(30))
def test_auction_finds_lexicographically_first_shortest_path_with_feasible_prices(seed):
    rng = random.Random(seed)
    graph = {
        node: [
            Arc(label, rng.randrange(3), rng.randint(node + 1, min(node + 3, 12)))
            for label in "abc"[: node % 5 + 2]
        ]
        for node in range(12)
    }
    graph[7] = []

    def enumerate_paths(node):
        if node == 12:
            return [(0, "")]
        return [
            (arc.cost + cost, arc.label + labels)
            for arc in graph[node]
            for cost, labels in enumerate_paths(arc.head)
        ]

    auction = Auction(graph.get, 12)
    path = auction.cheapest_path(0)
    assert (path and (auction.prices[0], "".join(arc.label for arc in path))) == min(
        enumerate_paths(0), default=None
    )
    for node, arcs in graph.items():
        assert all(
            auction.prices.get(node, 0) <= arc.cost + auction.prices.get(arc.head, 0)
            for arc in arcs
        )


def test_repair_matches_reference_for_all_short_shapes():
    for shape in map(
        "".join,
        (
            letters
            for length in range(5)
            for letters in product("suaxSUA-", repeat=length)
        ),
    ):
        assert audit_of(shape) == reference_audit(shape), shape


def test_segmented_repair_matches_unsegmented_for_long_shapes():
    rng = random.Random(3)
    for _ in range(150):
        shape = "".join(
            rng.choices(
                rng.choice(["suaxSUA-", "ua", "uuua-", "s-"]), k=rng.randint(5, 45)
            )
        )
        segments = re.findall(f".{{1,{rng.randint(1, 12)}}}", shape)
        states = find_boundary_states(
            [
                find_segment_paths(segment, i == len(segments), EditCosts())
                for i, segment in enumerate(segments, 1)
            ]
        )
        assert (
            "".join(map(audit_of, segments, states, states[1:]))
            == audit_of(shape)
            == reference_audit(shape)
        ), shape


def test_custom_edit_costs_change_repair():
    assert audit_of("uua") == "DKK"
    assert audit_of("uua", costs=EditCosts(delete=9)) == "KIKK"
    assert audit_of("s", costs=EditCosts(rerole=9, delete=9, insert=1)) == "KII"


def test_auction_steps_scale_linearly_with_row_count():
    def count_steps(n_rows):
        shape = "".join(random.Random(1).choices("uuaaxUA-", k=n_rows))
        auction = Auction(
            partial(edit_lattice._arcs, shape, True, EditCosts()), (n_rows, END)
        )
        for row in range(n_rows, -1, -edit_lattice.ROWS_PER_AUCTION):
            auction.settle_layer((row, state) for state in NON_TERMINAL_STATES)
        return auction.steps

    assert count_steps(4000) < 13 * count_steps(400)


@pytest.mark.parametrize("segment_rows", [1024, 4])
def test_edge_case_conversations_match_reference(spark, no_broadcast, segment_rows):
    rng = random.Random(5)
    rows = [
        row
        for conv_id in [None, 2**62, *range(-2, 120)]
        for row in generate_turns(rng, conv_id, rng.randint(1, 14))
    ]
    rows += rng.choices(rows, k=60) + [
        (200, 0, "user", "Long. " * 200_000),
        (200, 1, "assistant", "word " * 200_000),
    ]
    repairs = repair_conversations(
        with_conflicting_columns(make_df(spark, rows, SCHEMA)),
        segment_rows=segment_rows,
    )
    assert collect_by_id(build_repair_report(repairs)) == reference_reports(rows)


def test_skewed_conversation_with_duplicates_is_split_into_bounded_segments(spark):
    rows = [
        *generate_turns(random.Random(8), 1, 150),
        *[(1, 40, "user", "Again.")] * 150,
        (2, 0, "user", "Hi."),
    ]
    repairs = repair_conversations(make_df(spark, rows, SCHEMA), segment_rows=16)
    assert repairs.selectExpr("max(size(steps))").first()[0] <= 17
    assert collect_by_id(build_repair_report(repairs)) == reference_reports(rows)


def test_repaired_turns_include_edit_labels(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hi."),
        (1, 1, "user", "Hi."),
        (1, 4, "user", "Hello."),
    ]
    turns = make_df(spark, [*rows, (2, 0, "user", "Anyone?")], SCHEMA)
    repaired = get_repaired_turns(
        repair_conversations(turns, EditCosts(delete=9))
    ).orderBy("conv_id", "segment", "place")
    assert [
        (row.conv_id, row.role, row.text, row.edit, row.turn)
        for row in repaired.collect()
    ] == [
        (1, "system", "Be brief.", "K", 0),
        (1, "user", "Hi.", "K", 1),
        (1, "assistant", "Hello.", "R", 4),
        (2, "user", "Anyone?", "K", 0),
        (2, "assistant", "", "I", None),
    ]


def test_empty_input_reports_only_expected_conversation_ids(spark):
    repairs = repair_conversations(make_df(spark, [], SCHEMA))
    assert (
        get_repaired_turns(repairs).isEmpty() and build_repair_report(repairs).isEmpty()
    )
    assert collect_by_id(
        build_repair_report(repairs, make_df(spark, [(7,), (7,)], "conv_id bigint"))
    ) == {7: plain_repair.build_report([])}


def test_jobs_match_reference_on_sample_conversations(spark, medium_dir):
    table = pq.read_table(
        f"{medium_dir}/conversations.parquet",
        columns=["conv_id", "turn", "role", "text"],
    )
    expected = reference_reports(tuple(row.values()) for row in table.to_pylist())
    assert collect_by_id(jobs.audit_conversations(spark, medium_dir)) == expected
    expected_row_count = sum(
        len(audit.replace("D", "")) for *_, audit, _ in expected.values()
    )
    assert jobs.repair_conversations(spark, medium_dir).count() == expected_row_count
