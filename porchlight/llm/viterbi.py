"""Viterbi decoding over a lattice whose edges are added in batches.

Every path passes through the positions that no edge spans. These split the lattice into independent segments, so a
single vectorised step extends the paths at the same depth in every segment.
"""

import numpy as np

# Too few segments exceed this depth for a vectorised step to be worthwhile.
_SHARED_STEPS = 32


class BestPaths:
    """Viterbi state that stores only the best incoming edge per position. Ties go to the longest edge."""

    def __init__(self, n_positions: int):
        self._totals = np.full(n_positions, -np.inf)
        self._origins = np.full(n_positions, -1, np.int32)
        self._labels = np.zeros(n_positions, np.int32)
        self._spanned = np.zeros(n_positions, bool)

    def extend(
        self,
        starts: np.ndarray,
        ends: np.ndarray,
        labels: np.ndarray,
        scores: np.ndarray,
    ) -> None:
        """Add a batch of edges, in any order. Each must start later than every edge from previous calls."""
        if not len(starts):
            return
        window = slice(starts.min(), ends.max() + 1)
        best_scores = self._totals[window]
        spanned = self._spanned[window]
        starts = starts - window.start
        ends = ends - window.start
        width = len(best_scores)
        spanned |= (
            np.cumsum(
                np.bincount(starts + 1, minlength=width)
                - np.bincount(ends, minlength=width)
            )
            > 0
        )
        # A segment that began in an earlier batch is treated as deep and handled by the scalar loop.
        depths = np.arange(width) - np.maximum.accumulate(
            np.where(spanned, -_SHARED_STEPS, np.arange(width))
        )
        steps = np.minimum(depths, _SHARED_STEPS).astype(np.uint8)[starts]
        counts = np.bincount(steps, minlength=_SHARED_STEPS)[:_SHARED_STEPS]
        *edges_by_step, deep = np.split(
            np.argsort(steps, kind="stable"), np.cumsum(counts)
        )

        best_edges = np.full(width, -1)
        for step, edges in enumerate(edges_by_step):
            path_scores = scores[edges] + (best_scores[starts[edges]] if step else 0.0)
            targets = ends[edges]
            is_better = path_scores > best_scores[targets]
            best_scores[targets[is_better]], best_edges[targets[is_better]] = (
                path_scores[is_better],
                edges[is_better],
            )
        deep = deep[np.argsort(starts[deep], kind="stable")]
        best_scores_view = best_scores.data
        best_edges_view = best_edges.data
        for edge, start, end, score in zip(
            deep.data, starts[deep].data, ends[deep].data, scores[deep].data
        ):
            if (path_score := best_scores_view[start] + score) > best_scores_view[end]:
                best_scores_view[end], best_edges_view[end] = path_score, edge

        improved = np.flatnonzero(best_edges >= 0)
        self._origins[window][improved] = starts[best_edges[improved]] + window.start
        self._labels[window][improved] = labels[best_edges[improved]]

    def trace(self) -> tuple[np.ndarray, np.ndarray]:
        """Backtrack the best paths and return their edge starts and labels in order. Labels must be non-negative."""
        path_labels = np.full(len(self._origins), -1, np.int32)
        ends = np.flatnonzero(~self._spanned & (self._origins >= 0))
        while len(ends):
            predecessors = self._origins[ends]
            path_labels[predecessors] = self._labels[ends]
            ends = predecessors[self._spanned[predecessors]]
        starts = np.flatnonzero(path_labels >= 0)
        return starts, path_labels[starts]
