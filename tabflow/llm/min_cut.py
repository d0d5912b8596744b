"""Binary labelling of graph nodes using a minimum s-t cut."""

from collections import deque
from collections.abc import Iterable, Sequence


def min_cut_source_side(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is in the smallest source side of any minimum cut.

    A positive terminal capacity is from the source and a negative one is to the sink. Edges
    ``(u, v, capacity)`` are undirected. Flow is pushed along shortest augmenting paths from each
    node with excess in turn. Once a node can no longer reach the sink, neither can any node
    reachable from it, so those nodes are final and later searches skip them.
    """
    excess = list(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity
    on_source_side = [False] * len(excess)

    def find_augmenting_path(start: int) -> tuple[int | None, dict[int, int]]:
        predecessors = {start: start}
        queue = deque([start])
        while queue:
            node = queue.popleft()
            if excess[node] < 0:
                return node, predecessors
            for neighbour, capacity in residual[node].items():
                if (
                    capacity
                    and neighbour not in predecessors
                    and not on_source_side[neighbour]
                ):
                    predecessors[neighbour] = node
                    queue.append(neighbour)
        return None, predecessors

    for start in range(len(excess)):
        while excess[start] > 0 and not on_source_side[start]:
            end, predecessors = find_augmenting_path(start)
            if end is None:
                for node in predecessors:
                    on_source_side[node] = True
                continue
            path = [(predecessors[end], end)]
            while (node := path[-1][0]) != start:
                path.append((predecessors[node], node))
            flow = min(excess[start], -excess[end], *(residual[u][v] for u, v in path))
            excess[start] -= flow
            excess[end] += flow
            for u, v in path:
                residual[u][v] -= flow
                residual[v][u] += flow
    return on_source_side
