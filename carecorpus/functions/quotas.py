"""Compute per-split group quotas for a stratified group split with target row counts.

A group's shape is its row count in each stratum. Groups with the same shape are interchangeable, so
planning needs only a histogram of the shapes, regardless of the number of groups.
"""

from collections import Counter
from collections.abc import Hashable, Mapping, Sequence
from itertools import permutations

import numpy as np

GroupShape = tuple[tuple[Hashable, int], ...]
"""The `(stratum, row_count)` pairs of a group."""

_MAX_SWEEPS = 8
_MAX_SWAPS = 100
_MAX_SWAP_SHAPES = 128


def plan_quotas(
    shape_counts: Mapping[GroupShape, int], targets: Mapping[Hashable, Sequence[int]]
) -> dict[GroupShape, list[int]]:
    """Return each shape's group count per split, given the target row counts of each stratum.

    Large groups are allocated first and small ones fill the remainder, so split sizes are exact
    given enough single-row groups. A shape with only a few groups goes to the largest split, so
    that no oversized group dominates a small split. Each stratum's error is normalized by the size
    of its largest group.
    """
    plan = _QuotaPlan(shape_counts, targets)
    unallocated = Counter()
    for shape, num_groups in shape_counts.items():
        unallocated.update({stratum: rows * num_groups for stratum, rows in shape})
    for shape in plan.quotas:
        shape_rows = {stratum: rows * shape_counts[shape] for stratum, rows in shape}
        plan.place(
            shape,
            {
                stratum: rows / unallocated[stratum]
                for stratum, rows in shape_rows.items()
            },
        )
        unallocated.subtract(shape_rows)

    for _ in range(_MAX_SWEEPS):
        prev_error = np.square(plan.errors()).sum()
        for shape in plan.quotas if prev_error else ():
            plan.place(shape, {stratum: 1 for stratum, _ in shape})
        if np.square(plan.errors()).sum() >= prev_error:
            break
    for _ in range(_MAX_SWAPS):
        if np.abs(plan.errors()).max(initial=0) <= 1 or not plan.trade():
            break
    return {shape: quota.tolist() for shape, quota in plan.quotas.items()}


class _QuotaPlan:
    """Tracks the current quotas, largest shape first, and the row deficit of each stratum."""

    def __init__(
        self,
        shape_counts: Mapping[GroupShape, int],
        targets: Mapping[Hashable, Sequence[int]],
    ):
        self._groups = shape_counts
        self._largest = Counter()
        for stratum, rows in (entry for shape in shape_counts for entry in shape):
            self._largest[stratum] = max(self._largest[stratum], rows)
        self._lacking = {
            stratum: np.array(targets[stratum])
            for stratum in sorted(self._largest, key=str)
        }
        sorted_shapes = sorted(
            shape_counts, key=lambda shape: (-self._weight(shape), str(shape))
        )
        self.quotas = {
            shape: np.zeros_like(self._lacking[shape[0][0]]) for shape in sorted_shapes
        }

    def errors(self) -> np.ndarray:
        """Return the row deficits by (stratum, split), normalized by each stratum's largest group."""
        return np.array(
            [rows / self._largest[stratum] for stratum, rows in self._lacking.items()]
        )

    def place(self, shape: GroupShape, fractions: Mapping[Hashable, float]) -> None:
        """Reallocate a shape's groups to cover the given fraction of each stratum's deficit."""
        self._shift(shape, -self.quotas[shape])
        demand = sum(
            fractions[stratum]
            * self._lacking[stratum]
            * rows
            / self._largest[stratum] ** 2
            for stratum, rows in shape
        )
        self._shift(
            shape, _round_to_total(demand / self._weight(shape), self._groups[shape])
        )

    def trade(self) -> bool:
        """Apply the pair of moves that most reduces the largest errors; return False if none does."""
        errors = self.errors()
        stratum_index = {stratum: i for i, stratum in enumerate(self._lacking)}
        worst_stratum = list(self._lacking)[np.abs(errors).max(axis=1).argmax()]
        shapes = [shape for shape in self.quotas if worst_stratum in dict(shape)]
        deltas = [
            dst - src
            for dst, src in permutations(np.eye(errors.shape[1], dtype=int), 2)
        ]
        moves = [(shapes[0], 0 * deltas[0])] + [
            (shape, delta)
            for shape in shapes[:: len(shapes) // _MAX_SWAP_SHAPES + 1]
            for delta in deltas
            if min(self.quotas[shape] + delta) >= 0
        ]
        effects = np.zeros((len(moves), *errors.shape))
        for effect, (shape, delta) in zip(effects, moves):
            for stratum, rows in shape:
                effect[stratum_index[stratum]] = delta * rows / self._largest[stratum]
        costs = np.array(
            [_allocation_cost(errors - effect - effects) for effect in effects]
        )
        for pair_index in np.argsort(costs, axis=None)[
            : (costs < costs[0, 0] * (1 - 1e-9)).sum()
        ]:
            (shape, delta), (other_shape, other_delta) = (
                moves[i] for i in divmod(pair_index, len(moves))
            )
            if (
                shape != other_shape
                or min(self.quotas[shape] + delta + other_delta) >= 0
            ):
                self._shift(shape, delta)
                self._shift(other_shape, other_delta)
                return True
        return False

    def _shift(self, shape: GroupShape, delta: np.ndarray) -> None:
        for stratum, rows in shape:
            self._lacking[stratum] -= rows * delta
        self.quotas[shape] += delta

    def _weight(self, shape: GroupShape) -> float:
        return sum((rows / self._largest[stratum]) ** 2 for stratum, rows in shape)


def _allocation_cost(errors: np.ndarray) -> np.ndarray:
    """Sum the errors raised to the 8th power, so that the largest errors dominate the cost."""
    return (np.square(np.square(np.square(errors)))).sum(axis=(-2, -1))


def _round_to_total(desired: np.ndarray, total: int) -> np.ndarray:
    """Return the non-negative integer counts closest to `desired` that sum to `total`."""
    excess = (np.cumsum(np.sort(desired)[::-1]) - total) / np.arange(
        1, len(desired) + 1
    )
    projected = np.maximum(desired - excess.max(), 0)
    counts = np.floor(projected).astype(np.int64)
    counts[np.argsort(counts - projected, kind="stable")[: total - counts.sum()]] += 1
    return counts
