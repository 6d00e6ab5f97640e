"""Brute-force reference implementations for verifying the distributed algorithms."""

import math
from collections import defaultdict
from collections.abc import Hashable, Iterable


def components(edges: Iterable[tuple[Hashable, Hashable]]) -> set[frozenset]:
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    result, unvisited = set(), set(neighbours)
    while unvisited:
        component = frozenset(hops({unvisited.pop()}, neighbours))
        unvisited -= component
        result.add(component)
    return result


def hops(sources: set, neighbours: dict) -> dict:
    distances = dict.fromkeys(sources, 0)
    queue = list(sources)
    for node in queue:
        for neighbour in neighbours.get(node, ()):
            if neighbour not in distances:
                distances[neighbour] = distances[node] + 1
                queue.append(neighbour)
    return distances


def assert_irredundant_cover(pairs: set[tuple], assignments: list[tuple]) -> None:
    """Assert that each element is assigned to exactly one set containing it and that no selected set is redundant."""
    assert set(assignments) <= pairs
    assert sorted(element for _, element in assignments) == sorted(
        {element for _, element in pairs}
    )
    selected_sets = {set_id for set_id, _ in assignments}
    covering_sets = defaultdict(list)
    for set_id, element in pairs:
        if set_id in selected_sets:
            covering_sets[element].append(set_id)
    assert {
        sets[0] for sets in covering_sets.values() if len(sets) == 1
    } == selected_sets


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for row, left_char in enumerate(left, 1):
        prev_costs, costs = costs, [row]
        for column, right_char in enumerate(right):
            costs.append(
                min(
                    costs[-1] + 1,
                    prev_costs[column + 1] + 1,
                    prev_costs[column] + (left_char != right_char),
                )
            )
    return costs[-1]


def trigrams(text: str) -> frozenset[str]:
    return frozenset(text[start : start + 3] for start in range(len(text) - 2))


def jaccard(left: frozenset, right: frozenset) -> float:
    return len(left & right) / len(left | right) if left and right else 0.0


def haversine_metres(point_a: tuple, point_b: tuple) -> float:
    sin_half_dlat, sin_half_dlon = (
        math.sin(math.radians(abs(a - b)) / 2) for a, b in zip(point_a, point_b)
    )
    cos_lat_product = math.cos(math.radians(point_a[0])) * math.cos(
        math.radians(point_b[0])
    )
    return (
        2
        * 6_371_000
        * math.asin(
            min(1.0, math.sqrt(sin_half_dlat**2 + cos_lat_product * sin_half_dlon**2))
        )
    )
