"""Minimum s-t cut of a sparse graph using shortest augmenting paths."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Sequence


def find_source_side(
    terminals: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return a mask of source-side nodes for the minimum cut with the smallest source side.

    A positive `terminals[n]` gives the capacity from the source to node n; a negative value gives
    the capacity from node n to the sink. `edges` are undirected `(node, node, capacity)` tuples.
    """
    excess = list(terminals)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity

    # A node with no path to the sink never regains one, so later searches skip it.
    source_side = [False] * len(excess)
    for start in range(len(excess)):
        while excess[start] > 0 and not source_side[start]:
            parents, end = _find_augmenting_path(start, residual, excess, source_side)
            if end is None:
                for node in parents:
                    source_side[node] = True
                break
            path, node = [], end
            while node != start:
                path.append((parents[node], node))
                node = parents[node]
            flow = min(excess[start], -excess[end], *(residual[a][b] for a, b in path))
            excess[start] -= flow
            excess[end] += flow
            for a, b in path:
                residual[a][b] -= flow
                residual[b][a] += flow
    return source_side


def _find_augmenting_path(
    start: int,
    residual: list[dict[int, int]],
    excess: list[int],
    source_side: list[bool],
) -> tuple[dict[int, int], int | None]:
    """Return the BFS parent map and the nearest node with residual capacity to the sink, if any."""
    parents, queue = {start: start}, deque([start])
    while queue:
        node = queue.popleft()
        if excess[node] < 0:
            return parents, node
        for neighbour, capacity in residual[node].items():
            if capacity > 0 and neighbour not in parents and not source_side[neighbour]:
                parents[neighbour] = node
                queue.append(neighbour)
    return parents, None
