"""The auction algorithm for shortest paths (Bertsekas 1991) on a layered directed acyclic graph.

Each node has a price that never exceeds the cost of an outgoing arc plus the price of that arc's head.
An arc is tight when the two are equal, and the algorithm maintains a path of tight arcs from the origin.
If the last node has no tight arc, its price is raised and the path contracts; otherwise the path extends.
Once the path reaches a settled node, whose distance to the goal is known, the prices along the path
are exact distances as well.
"""

import math
from collections.abc import Callable, Hashable, Iterable, Sequence
from functools import cache
from typing import NamedTuple


class Arc(NamedTuple):
    """A directed edge to the node ``head`` with a non-negative integer ``cost``."""

    label: str
    cost: int
    head: Hashable


class Auction:
    """Shortest-path solver for paths to ``goal``. ``get_arcs`` returns a node's outgoing arcs, sorted by label."""

    def __init__(
        self, get_arcs: Callable[[Hashable], Sequence[Arc]], goal: Hashable
    ) -> None:
        self._arcs, self._goal = cache(get_arcs), goal
        self._settled = {goal}
        self._opening_price = 0
        self.prices = {goal: 0}
        self.steps = 0

    def settle(self, origin: Hashable) -> float:
        """Update prices until ``origin`` is settled, and return its distance to the goal (infinite if unreachable)."""
        path = [origin]
        prices = self.prices
        initial_price = self._opening_price
        while path and path[-1] not in self._settled:
            node, arcs = path[-1], self._arcs(path[-1])
            candidate_prices = [
                cost + prices.get(head, initial_price) for _, cost, head in arcs
            ]
            min_price = min(candidate_prices, default=math.inf)
            is_tight = min_price == prices.get(node, initial_price)
            prices[node] = min_price
            if min_price < math.inf and (is_tight or node == origin):
                path.append(arcs[candidate_prices.index(min_price)].head)
            else:
                path.pop()
            self.steps += 1
        self._settled.update(path)
        return prices[origin]

    def settle_layer(self, nodes: Iterable[Hashable]) -> None:
        """Settle ``nodes`` and use their minimum distance as the initial price for earlier layers.

        Every path from an earlier layer must pass through ``nodes``. Calling this every few layers,
        backwards from the goal, keeps the running time linear. With initial prices of zero, each
        node's price would have to be raised incrementally to its full distance.
        """
        self._opening_price = min(map(self.settle, nodes))

    def cheapest_path(self, origin: Hashable) -> list[Arc] | None:
        """Return the shortest path, breaking ties by label order, or None if the goal is unreachable.

        Every shortest path consists of tight arcs. Paths are always extended along the first tight arc
        and prices never decrease, so a settled node's first tight arc still leads to a settled node.
        """
        if self.settle(origin) == math.inf:
            return None
        path, node = [], origin
        while node != self._goal:
            arcs_to_settled = (
                arc for arc in self._arcs(node) if arc.head in self._settled
            )
            path.append(
                next(
                    arc
                    for arc in arcs_to_settled
                    if arc.cost + self.prices[arc.head] == self.prices[node]
                )
            )
            node = path[-1].head
        return path
