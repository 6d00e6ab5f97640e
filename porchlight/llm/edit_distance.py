"""Exact edit distance, optimized for similar strings."""

import numpy as np

_INITIAL_SCAN_WIDTH = 16


def edit_distance(left: str, right: str, max_distance: int) -> int | None:
    """Return the Levenshtein distance in code points, or None if it exceeds ``max_distance``.

    For each edit count, finds the furthest reachable row on every diagonal of the DP matrix, so runtime grows with the
    length plus the square of the distance (Ukkonen, "Algorithms for approximate string matching", 1985).
    """
    if left == right:
        return 0
    target_diag = len(right) - len(left)
    if abs(target_diag) > max_distance:
        return None
    # The sentinels differ from each other and from every code point, so matching stops at the end of either string.
    left_codes, right_codes = (
        np.append(code_points(text), sentinel)
        for text, sentinel in ((left, -1), (right, -2))
    )
    furthest_rows = np.full(2 * max_distance + 3, -2)
    furthest_rows[max_distance + 1] = -1
    for edits in range(max_distance + 1):
        remaining = max_distance - edits
        diags = np.arange(
            max(-edits, -len(left), target_diag - remaining),
            min(edits, len(right), target_diag + remaining) + 1,
        )
        indices = diags + max_distance + 1
        rows = np.maximum(
            np.maximum(furthest_rows[indices], furthest_rows[indices + 1]) + 1,
            furthest_rows[indices - 1],
        )
        rows = np.minimum(rows, np.minimum(len(left), len(right) - diags))
        active = np.arange(len(rows))
        for _ in range(3):
            active = active[
                left_codes[rows[active]] == right_codes[rows[active] + diags[active]]
            ]
            rows[active] += 1
        for i in active:
            rows[i] += _common_prefix_length(
                left_codes[rows[i] :], right_codes[rows[i] + diags[i] :]
            )
        furthest_rows[indices] = rows
        if furthest_rows[target_diag + max_distance + 1] == len(left):
            return edits
    return None


def code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<i4")


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    start, width = 0, _INITIAL_SCAN_WIDTH
    while True:
        stop = min(start + width, len(left), len(right))
        mismatches = np.flatnonzero(left[start:stop] != right[start:stop])
        if len(mismatches):
            return start + mismatches[0]
        start, width = stop, 4 * width
