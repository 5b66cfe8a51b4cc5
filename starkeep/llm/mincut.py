"""Binary labelling of a small graph using a minimum s-t cut."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


def min_cut_source_mask(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return a mask of the source-side nodes of the minimum cut with the smallest source side.

    A positive entry in `terminal_capacities` is the capacity from the source to that node, and a
    negative entry is the capacity from the node to the sink. Edges are undirected (u, v, capacity)
    tuples.

    Each node in turn pushes its excess along shortest augmenting paths. When no path remains, all
    nodes reachable from it are permanently disconnected from the sink and later searches skip them.
    """
    excess = list(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity
    is_source_side = [False] * len(excess)

    def find_augmenting_path(start: int) -> tuple[int | None, dict[int, int]]:
        parents, queue = {start: start}, [start]
        for node in queue:
            if excess[node] < 0:
                return node, parents
            for neighbour, residual_capacity in residual[node].items():
                if (
                    residual_capacity
                    and neighbour not in parents
                    and not is_source_side[neighbour]
                ):
                    parents[neighbour] = node
                    queue.append(neighbour)
        return None, parents

    for start in range(len(excess)):
        while excess[start] > 0 and not is_source_side[start]:
            end, parents = find_augmenting_path(start)
            if end is None:
                for node in parents:
                    is_source_side[node] = True
                break
            path, node = [], end
            while node != start:
                path.append((parents[node], node))
                node = parents[node]
            flow = min(excess[start], -excess[end], *(residual[u][v] for u, v in path))
            excess[start] -= flow
            excess[end] += flow
            for u, v in path:
                residual[u][v] -= flow
                residual[v][u] += flow
    return is_source_side
