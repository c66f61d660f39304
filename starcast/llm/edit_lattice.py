"""Minimum-cost edits that make a conversation's role initials match ``(s?(ua)+)?``, as shortest paths in a lattice.

A node is the number of rows consumed and a state of the pattern's automaton. The lattice depends only on a
conversation's shape, which encodes each row as one character: ``s``, ``u`` or ``a`` for the role's initial and
``x`` for any other role, in upper case if the row is truncated, or ``-`` if the row must be deleted.
"""

from collections.abc import Sequence
from functools import lru_cache, partial
from typing import NamedTuple

from starcast.llm.auction import Arc, Auction

# Automaton states: initial, after a system, user or assistant row, and terminal.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, END = range(5)
NON_TERMINAL_STATES = range(END)
MUST_DELETE = "-"
# Interval, in rows, at which the auction algorithm computes node prices for every state.
ROWS_PER_AUCTION = 8


class EditCosts(NamedTuple):
    """The non-negative integer cost of each edit. ``truncated`` is an extra penalty for retaining a truncated row."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


class SegmentPath(NamedTuple):
    """The minimum-cost path through a segment from state ``entry`` to state ``exit``, with its edit labels in ``audit``."""

    entry: int
    exit: int
    cost: int
    audit: str


@lru_cache(maxsize=256)
def cheapest_edits(
    shape: str, entry: int, exit: int, costs: EditCosts
) -> list[Arc] | None:
    """Return the minimum-cost edit sequence between two states, or None if ``exit`` is unreachable.

    The labels are D(elete), I(nsert), K(eep) and R(erole), and ties are broken by their ASCII order. Inserting
    after the last row is allowed only when ``exit`` is ``END``; otherwise the insertion belongs to the next segment.
    """
    auction = Auction(partial(_arcs, shape, exit == END, costs), (len(shape), exit))
    for row in range(len(shape), 0, -ROWS_PER_AUCTION):
        auction.settle_layer((row, state) for state in NON_TERMINAL_STATES)
    return auction.cheapest_path((0, entry))


def find_segment_paths(
    shape: str, is_last: bool, costs: EditCosts
) -> list[SegmentPath]:
    """Return the minimum-cost path through a conversation segment for each feasible pair of entry and exit states."""
    segment_paths = []
    for exit in (END,) if is_last else NON_TERMINAL_STATES:
        for entry in NON_TERMINAL_STATES:
            if path := cheapest_edits(shape, entry, exit, costs):
                labels, arc_costs, _ = zip(*path, strict=True)
                segment_paths.append(
                    SegmentPath(entry, exit, sum(arc_costs), "".join(labels))
                )
    return segment_paths


def find_boundary_states(segments: Sequence[Sequence[SegmentPath]]) -> list[int]:
    """Return the states before, between and after the segments on the minimum-cost path through all of them."""

    def get_arcs(node: tuple[int, int]) -> list[Arc]:
        segment_index, state = node
        return sorted(
            Arc(path.audit, path.cost, (segment_index + 1, path.exit))
            for path in segments[segment_index]
            if path.entry == state
        )

    auction = Auction(get_arcs, (len(segments), END))
    for segment_index in range(len(segments) - 1, 0, -1):
        auction.settle_layer((segment_index, state) for state in NON_TERMINAL_STATES)
    return [START, *(arc.head[1] for arc in auction.cheapest_path((0, START)))]


def _arcs(
    shape: str, may_end: bool, costs: EditCosts, node: tuple[int, int]
) -> list[Arc]:
    """Return a node's outgoing arcs. Consecutive insertions never lower the cost, so nodes after an insertion are flagged."""
    row, state, *after_insert = node
    next_state = AFTER_ASSISTANT if state == AFTER_USER else AFTER_USER
    if row == len(shape):
        is_accepting = state in (START, AFTER_ASSISTANT)
        return (
            [
                (
                    Arc("", 0, (row, END))
                    if is_accepting
                    else Arc("I", costs.insert, (row, next_state))
                )
            ]
            if may_end
            else []
        )

    arcs = [Arc("D", costs.delete, (row + 1, state))]
    if not after_insert:
        arcs.append(Arc("I", costs.insert, (row, next_state, True)))
    if (role_initial := shape[row].lower()) != MUST_DELETE:
        penalty = costs.truncated if shape[row].isupper() else 0
        if (role_initial, state) == ("s", START):
            arcs.append(Arc("K", penalty, (row + 1, AFTER_SYSTEM)))
        is_expected_role = role_initial == (
            "a" if next_state == AFTER_ASSISTANT else "u"
        )
        arcs.append(
            Arc("K", penalty, (row + 1, next_state))
            if is_expected_role
            else Arc("R", costs.rerole + penalty, (row + 1, next_state))
        )
    return arcs
