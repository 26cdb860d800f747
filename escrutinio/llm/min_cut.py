"""Optimal binary labelling of a page's blocks using max-flow/min-cut (Greig et al., 1989)."""

from collections.abc import Iterable, Sequence


def min_cut_labels(
    gains: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Select the nodes that maximise the sum of their `gains` minus the weights of edges to unselected nodes.

    A positive gain is a capacity from the source, and a negative gain is a capacity to the sink. Each node
    in turn pushes its excess along shortest augmenting paths. If no path remains, every node it can still
    reach is on the source side of the minimum cut and is skipped by later searches. Ties leave nodes unselected.
    """
    excess = list(gains)
    residual = [{} for _ in excess]
    for u, v, weight in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + weight
    selected = [False] * len(excess)
    for start in range(len(excess)):
        while excess[start] > 0 and not selected[start]:
            parents, visited = {start: start}, [start]
            for node in visited:
                if excess[node] < 0:
                    _augment(excess, residual, parents, node)
                    break
                for neighbour, capacity in residual[node].items():
                    if (
                        capacity
                        and not selected[neighbour]
                        and neighbour not in parents
                    ):
                        parents[neighbour] = node
                        visited.append(neighbour)
            else:
                for node in visited:
                    selected[node] = True
    return selected


def _augment(
    excess: list[int], residual: list[dict[int, int]], parents: dict[int, int], end: int
) -> None:
    path, start = [], end
    while parents[start] != start:
        path.append((parents[start], start))
        start = parents[start]
    flow = min(
        excess[start], -excess[end], *(residual[tail][head] for tail, head in path)
    )
    excess[start] -= flow
    excess[end] += flow
    for tail, head in path:
        residual[tail][head] -= flow
        residual[head][tail] += flow
