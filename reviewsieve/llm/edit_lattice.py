"""Per-segment conversation repair: a bidirectional Dijkstra search for the minimum-cost edit sequence.

A lattice node is the number of rows consumed and the last role emitted. A valid role sequence is an optional system
turn followed by complete user/assistant exchanges.
"""

from __future__ import annotations

import heapq
import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
BLANK = "blank"
DUPLICATE = "duplicate"
TRUNCATED = "truncated"

START_STATE = "-"
# Maps the initial of the last emitted role to the roles allowed next. Inserted and relabelled rows use the first one.
_TRANSITIONS = {START_STATE: "us", "s": "u", "u": "a", "a": "u"}
_ACCEPTING_STATES = (START_STATE, "a")

Node = tuple[int, str]
Edges = Mapping[Node, list[tuple[Node, int, str]]]


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit. Keeping a row is free; ``truncated`` is an extra penalty for retaining a truncated row."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if self.insert < 1 or min(self.rerole, self.delete, self.truncated) < 0:
            raise ValueError(
                "no cost may be negative, and an insertion may not be free"
            )


class SegmentPath(NamedTuple):
    """The optimal path through a segment between two states. ``written`` holds the state after each edit."""

    audit: str
    written: str
    cost: int
    entry: str
    exit: str


def crossings(
    initials: str, faults: str, first: bool, last: bool, costs: EditCosts
) -> list[SegmentPath]:
    """Return the optimal path for each feasible pair of entry and exit states, sorted by edit sequence (``audit``).

    A whole conversation has exactly one such path. ``initials`` and ``faults`` hold the first letter of each row's role
    and fault. Insertions between two segments belong to the second, so that no edit sequence of a segment is a prefix
    of another and their lexicographic order carries over to the whole conversation.
    """
    out_edges, in_edges = _build_lattice(initials, faults, last, costs)
    paths = []
    for entry in [START_STATE] if first else _TRANSITIONS:
        for exits in [_ACCEPTING_STATES] if last else _TRANSITIONS:
            if best := _bidirectional_search(
                out_edges,
                in_edges,
                (0, entry),
                [(len(initials), state) for state in exits],
            ):
                cost, edits = best
                states = _replay_edits(out_edges, (0, entry), edits)
                paths.append(
                    SegmentPath(edits, states, cost, entry, states[-1:] or entry)
                )
    return sorted(paths)


def choose_crossings(stretches: Sequence[Sequence[tuple[str, str, int]]]) -> list[int]:
    """Return the index of each segment's (entry, exit, cost) on the cheapest overall path; ties go to the earliest."""
    remaining_cost = dict.fromkeys(_ACCEPTING_STATES, 0)
    best_by_segment = []
    for paths in reversed(stretches):
        best = {}
        for path_index, (entry, exit_, cost) in enumerate(paths):
            candidate = (cost + remaining_cost[exit_], path_index)
            best[entry] = min(best.get(entry, candidate), candidate)
        remaining_cost = {entry: cost for entry, (cost, _) in best.items()}
        best_by_segment.append(best)

    state, selected_indices = START_STATE, []
    for paths, best in zip(stretches, reversed(best_by_segment)):
        selected_indices.append(best[state][1])
        state = paths[selected_indices[-1]][1]
    return selected_indices


def _build_lattice(
    initials: str, faults: str, last: bool, costs: EditCosts
) -> tuple[Edges, Edges]:
    out_edges = defaultdict(list)
    in_edges = defaultdict(list)

    def add_edge(source: Node, target: Node, cost: int, edit: str) -> None:
        out_edges[source].append((target, cost, edit))
        in_edges[target].append((source, cost, edit))

    for state, allowed in _TRANSITIONS.items():
        for row in range(len(initials) + last):
            add_edge((row, state), (row, allowed[0]), costs.insert, INSERT)
        for row, (initial, fault) in enumerate(zip(initials, faults)):
            add_edge((row, state), (row + 1, state), costs.delete, DELETE)
            if fault not in (BLANK[0], DUPLICATE[0]):
                penalty = costs.truncated * (fault == TRUNCATED[0])
                add_edge(
                    (row, state), (row + 1, allowed[0]), costs.rerole + penalty, REROLE
                )
                if initial in allowed:
                    add_edge((row, state), (row + 1, initial), penalty, KEEP)
    return out_edges, in_edges


class _DijkstraSearch:
    """One direction of the search. A node's label is the smallest (cost, edit sequence) pair found so far.

    Nodes of equal cost are popped in row order, so a label is final before a zero-cost edit extends it.
    """

    def __init__(self, edges: Edges, sources: Iterable[Node], direction: int) -> None:
        self._edges, self._direction = edges, direction
        self.labels = dict.fromkeys(sources, (0, ""))
        self.heap = sorted((0, direction * node[0], node) for node in self.labels)

    def advance(self) -> list[Node]:
        """Pop the lowest-cost node, relax its edges and return the neighbours whose labels improved."""
        cost, _, node = heapq.heappop(self.heap)
        best_cost, edits = self.labels[node]
        improved = []
        for neighbour, edge_cost, edit in (
            self._edges[node] if cost == best_cost else ()
        ):
            new_label = (
                cost + edge_cost,
                edits + edit if self._direction > 0 else edit + edits,
            )
            current_label = self.labels.get(neighbour, (math.inf, ""))
            if new_label < current_label:
                self.labels[neighbour] = new_label
                improved.append(neighbour)
            if new_label[0] < current_label[0]:
                heapq.heappush(
                    self.heap, (new_label[0], self._direction * neighbour[0], neighbour)
                )
        return improved


def _bidirectional_search(
    out_edges: Edges, in_edges: Edges, start: Node, goals: list[Node]
) -> tuple[int, str] | None:
    """Return the smallest (cost, edit sequence) from the start to a goal, searching until no tie can be missed."""
    forward = _DijkstraSearch(out_edges, [start], 1)
    reverse = _DijkstraSearch(in_edges, goals, -1)
    best_cost = math.inf
    while (
        forward.heap
        and reverse.heap
        and forward.heap[0][0] + reverse.heap[0][0] <= best_cost
    ):
        active, opposite = (
            (forward, reverse)
            if forward.heap[0][0] <= reverse.heap[0][0]
            else (reverse, forward)
        )
        for node in active.advance():
            if node in opposite.labels:
                best_cost = min(
                    best_cost, active.labels[node][0] + opposite.labels[node][0]
                )
    pairs = (
        (forward.labels[node], reverse.labels[node])
        for node in forward.labels.keys() & reverse.labels.keys()
    )
    return min(
        (
            (fwd_cost + rev_cost, prefix + suffix)
            for (fwd_cost, prefix), (rev_cost, suffix) in pairs
        ),
        default=None,
    )


def _replay_edits(out_edges: Edges, node: Node, edits: str) -> str:
    states = []
    for next_edit in edits:
        node = next(target for target, _, edit in out_edges[node] if edit == next_edit)
        states.append(node[1])
    return "".join(states)
