"""Exact top-k search over a block of vectors in columnar layout.

Implements BOND, branch and bound on decomposed data (de Vries, Mamoulis, Nes and Kersten, "Efficient
k-NN search on vertically decomposed data", 2002), for inner products within given score windows.
"""

import io
from collections.abc import Sequence
from typing import NamedTuple, Self

import numpy as np

from carecorpus.llm.embeddings import EXACT_FLOAT_LIMIT, as_integers

DIMENSIONS_PER_STEP = 8

ScoreWindow = tuple[float, float]
"""An inclusive `(min_score, max_score)` range."""


class ScanResult(NamedTuple):
    """The ranked top `(position, score)` pairs per window, and the number of components read."""

    best: list[list[tuple[int, int]]]
    components_read: int


class ColumnBlock:
    """An integer-valued matrix indexed by (dimension, vector), with min/max stats per dimension."""

    def __init__(self, columns: np.ndarray):
        self._columns = np.ascontiguousarray(columns, np.float64)
        self._ranges = np.stack([self._columns.min(axis=1), self._columns.max(axis=1)])

    def to_bytes(self) -> bytes:
        """Serialize the block, using int16 if all components fit."""
        fits_int16 = np.abs(self._ranges).max(initial=0) <= np.iinfo(np.int16).max
        with io.BytesIO() as buffer:
            np.save(
                buffer, self._columns.astype(np.int16) if fits_int16 else self._columns
            )
            return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        """Deserialize a block written by `to_bytes`."""
        return cls(np.load(io.BytesIO(data)))

    def search(
        self,
        query: np.ndarray,
        eligible_mask: np.ndarray,
        windows: Sequence[ScoreWindow],
        k: int,
    ) -> ScanResult:
        """Return the top k eligible vectors by inner product within each score window.

        Ties are broken by lowest position, and missing components are treated as 0. Dimensions are
        scanned in descending order of query magnitude. The possible contribution of the remaining
        dimensions bounds each score, and a vector is pruned once it cannot reach any window's top k.
        """
        query = query[: len(self._columns)]
        dim_order = np.argsort(-np.abs(query), kind="stable")[: np.count_nonzero(query)]
        weights = query[dim_order]
        ranges = self._ranges[:, dim_order]
        is_float_exact = np.abs(weights * ranges).max(axis=0).sum() < EXACT_FLOAT_LIMIT
        to_exact = np.asarray if is_float_exact else as_integers
        weights, scores = to_exact(weights), to_exact(np.zeros(len(eligible_mask)))
        contributions = np.sort(weights * to_exact(ranges), axis=0)
        min_remaining, max_remaining = np.cumsum(contributions[:, ::-1], axis=1)[
            :, ::-1
        ]

        is_candidate = eligible_mask.copy()
        components_read = 0
        candidates = np.flatnonzero(is_candidate)
        for start in range(0, len(dim_order), DIMENSIONS_PER_STEP):
            partial_scores = scores[candidates]
            bounds = (
                partial_scores + min_remaining[start],
                partial_scores + max_remaining[start],
            )
            is_candidate[candidates] = _top_k_candidate_mask(*bounds, windows, k)
            candidates = np.flatnonzero(is_candidate)
            if not len(candidates):
                break
            dim_slice = slice(start, start + DIMENSIONS_PER_STEP)
            # While many candidates remain, scanning full columns is cheaper than indexing into them.
            if 8 * len(candidates) > len(scores):
                scores += weights[dim_slice] @ to_exact(
                    values := self._columns[dim_order[dim_slice]]
                )
            else:
                values = self._columns[dim_order[dim_slice, None], candidates]
                scores[candidates] += weights[dim_slice] @ to_exact(values)
            components_read += values.size
        top_k = [_best(candidates, scores[candidates], window, k) for window in windows]
        return ScanResult(top_k, components_read)


def _top_k_candidate_mask(
    lower: np.ndarray, upper: np.ndarray, windows: Sequence[ScoreWindow], k: int
) -> np.ndarray:
    """Return a mask of the vectors that can still reach the top k of some window.

    Once k vectors are guaranteed to score within a window, the kth largest of their lower bounds
    becomes its pruning threshold.
    """
    is_candidate = np.zeros(len(lower), bool)
    for min_score, max_score in windows:
        guaranteed = lower[(lower >= min_score) & (upper <= max_score)]
        threshold = (
            np.partition(guaranteed, -k)[-k] if len(guaranteed) >= k else min_score
        )
        is_candidate |= (upper >= threshold) & (lower <= max_score)
    return is_candidate


def _best(
    positions: np.ndarray, scores: np.ndarray, window: ScoreWindow, k: int
) -> list[tuple]:
    in_window = np.flatnonzero((scores >= window[0]) & (scores <= window[1]))
    top_k = in_window[np.argsort(-scores[in_window], kind="stable")[:k]]
    return list(zip(positions[top_k].tolist(), map(int, scores[top_k])))
