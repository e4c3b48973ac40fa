"""In-memory algorithms for a graph that is known to fit in a single task.

A graph is passed as two parallel lists holding the source and target of each directed edge. An edge with
a null source marks its target as a seed, and one with a null target marks its source as a goal.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np


def _build_adjacency_list(sources: list, targets: list) -> dict[str | None, list[str]]:
    successors = defaultdict(list)
    for source, target in zip(sources, targets):
        successors[source].append(target)
    return successors


def _levels(successors: dict, start: str, visited: set) -> Iterator[set]:
    """Yield each BFS level after `start`, skipping vertices in `visited` and updating it in place."""
    frontier = {start}
    while frontier := {
        target
        for vertex in frontier
        for target in successors[vertex]
        if target not in visited
    }:
        visited |= frontier
        yield frontier


def shortest_paths(
    sources: list, targets: list, share: int, shares: int, only_goals: bool
) -> Iterator[tuple]:
    successors = _build_adjacency_list(sources, targets)
    goals = {source for source, target in zip(sources, targets) if target is None}
    for origin in sorted(successors[None])[share::shares]:
        for hops, level in enumerate(_levels(successors, origin, {None}), start=1):
            yield from (
                (origin, vertex, hops)
                for vertex in (level & goals if only_goals else level)
            )


def nearest_seed(sources: list, targets: list) -> Iterator[tuple]:
    successors = _build_adjacency_list(sources, targets)
    # Sorting the seeds keeps every BFS level sorted by origin, so ties resolve to the smallest seed.
    queue = [(seed, seed, 0) for seed in sorted(successors[None])]
    visited = set(successors[None])
    for origin, vertex, hops in queue:
        yield origin, vertex, hops
        unvisited = set(successors[vertex]) - visited
        visited |= unvisited
        queue += [(origin, target, hops + 1) for target in unvisited]


def _component_rows(members: set) -> Iterator[tuple]:
    component_id = min(members)
    return ((vertex, component_id, len(members)) for vertex in members)


def _assign_components(roots: list, successors: dict) -> Iterator[tuple]:
    """Group each unvisited root and the unvisited vertices reachable from it into a component."""
    visited = set()
    for root in roots:
        if root not in visited:
            visited.add(root)
            yield from _component_rows(
                {root}.union(*_levels(successors, root, visited))
            )


def connected_components(sources: list, targets: list) -> Iterator[tuple]:
    return _assign_components(
        sources, _build_adjacency_list(sources + targets, targets + sources)
    )


def strong_components(sources: list, targets: list) -> Iterator[tuple]:
    """Find strongly connected components (Kosaraju): traverse the reversed graph by descending DFS finish time."""
    successors = _build_adjacency_list(sources, targets)
    postorder, visited = [], set()
    stack = [(vertex, False) for vertex in set(sources)]
    while stack:
        vertex, is_finished = stack.pop()
        if is_finished:
            postorder.append(vertex)
        elif vertex not in visited:
            visited.add(vertex)
            stack += [
                (vertex, True),
                *((target, False) for target in successors[vertex]),
            ]
    return _assign_components(postorder[::-1], _build_adjacency_list(targets, sources))


def pagerank(
    sources: list, targets: list, iterations: int, reset: float
) -> Iterator[tuple]:
    vertex_indices = {
        vertex: index for index, vertex in enumerate(sorted({*sources, *targets}))
    }
    # A fixed summation order makes the scores independent of input row order.
    edges = sorted(
        (vertex_indices[source], vertex_indices[target])
        for source, target in zip(sources, targets)
    )
    src, dst = np.array(edges).T
    out_degree = np.bincount(src)[src]
    scores = np.ones(len(vertex_indices))
    for _ in range(iterations):
        scores = reset + (1 - reset) * np.bincount(
            dst, scores[src] / out_degree, len(vertex_indices)
        )
    return zip(vertex_indices, scores.tolist())
