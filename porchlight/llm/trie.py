"""A double-array trie over bytes (Aoe, "An efficient digital search algorithm by using a double-array structure")."""

from collections import deque
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby

import numpy as np

# Sentinel symbol outside the byte range. No key contains it, so it terminates every traversal.
BARRIER = 256


@dataclass(frozen=True)
class DoubleArrayTrie:
    """Trie where node ``s`` transitions on byte ``c`` to ``t = base[s] + c`` if ``check[t] == s``. The root is node 0.

    Attributes:
        values: Value of the key ending at each node, or -1 for non-terminal nodes.
    """

    base: np.ndarray
    check: np.ndarray
    values: np.ndarray

    @classmethod
    def build(cls, entries: Mapping[bytes, int]) -> "DoubleArrayTrie":
        """Build a trie from non-empty keys and non-negative values, using first-fit allocation for child slots."""
        base, check, values = {}, {}, {}
        occupied, last_branch_base = bytearray(b"\1"), 0
        queue = deque([(0, 0, sorted(entries))])
        while queue:
            node, depth, keys = queue.popleft()
            if keys and len(keys[0]) == depth:
                values[node] = entries[keys.pop(0)]
            children = {
                byte: list(group)
                for byte, group in groupby(keys, lambda key: key[depth])
            }
            if not children:
                continue
            # Branching nodes rarely fit the gaps left by earlier ones, so leave those gaps to single-child nodes.
            base[node] = _find_free_base(
                occupied, list(children), last_branch_base if len(children) > 1 else 0
            )
            if len(children) > 1:
                last_branch_base = base[node]
            for byte, group in children.items():
                child = base[node] + byte
                occupied[child], check[child] = 1, node
                queue.append((child, depth + 1, group))
        size = len(occupied) + BARRIER
        return cls(
            _to_dense_array(base, size, 0),
            _to_dense_array(check, size, -1),
            _to_dense_array(values, size, -1),
        )

    def matches(
        self, symbols: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Find every key in ``symbols``, which must end with ``BARRIER``, by traversing from all positions at once.

        Yields ``(length, starts, values)`` for the matches of each length, shortest first.
        """
        starts = np.arange(len(symbols))
        nodes = np.zeros(len(symbols), np.int64)
        length = 0
        while len(starts):
            children = self.base[nodes] + symbols[length:][starts]
            active_idx = np.flatnonzero(self.check[children] == nodes)
            starts = starts[active_idx]
            nodes = children[active_idx]
            length = length + 1
            values = self.values[nodes]
            terminal_idx = np.flatnonzero(values >= 0)
            yield length, starts[terminal_idx], values[terminal_idx]


def _find_free_base(occupied: bytearray, child_bytes: list[int], base: int) -> int:
    while True:
        if len(occupied) < base + 2 * BARRIER or occupied.find(1, -2 * BARRIER) >= 0:
            occupied.extend(bytes(2 * BARRIER))
        base = occupied.index(0, base + child_bytes[0]) - child_bytes[0]
        if not any(occupied[base + byte] for byte in child_bytes):
            return base
        base += 1


def _to_dense_array(
    entries: Mapping[int, int], size: int, fill_value: int
) -> np.ndarray:
    array = np.full(size, fill_value, np.int32)
    array[list(entries)] = list(entries.values())
    return array
