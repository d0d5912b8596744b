"""Per-block likelihood computations and a Newton solver for logistic regression.

This module is serialised with the tasks that use it, so it imports nothing from the rest of the
package. A block has one column per training row: its label, its dense features, and for each
categorical feature the index of its active one-hot flag, or 0. One-hot vectors are never
materialised: their part of the gradient and Hessian is derived from sums per *cell*, an observed
combination of flags.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

MAX_ITERATIONS = 1_000

# The solver converges when no weight changes by more than this fraction. Newton's method
# converges quadratically, so the error after that step is roughly the square of this.
_RELATIVE_STEP_TOLERANCE = 1e-3
# Step tolerance for weights that are zero, in standard errors.
_ABSOLUTE_STEP_TOLERANCE = 1e-7
# A relative increase in the objective below this is treated as floating-point noise.
_NOISE_TOLERANCE = 1e-11
# Keeps the step defined when an extreme outlier dominates several features. The optimum is unchanged.
_DAMPING = 1e-14
# Conjugate gradient stops when the squared residual falls to this fraction of its initial value.
_FLAG_RESIDUAL_TOLERANCE = 1e-24


class LikelihoodSums(NamedTuple):
    """Aggregates from one pass over the data at fixed weights.

    ``dense`` holds the positive count, the log loss, and the totals, gradient and Hessian of the
    intercept and dense features. ``cells`` has one row of flag indices per categorical feature.
    The rows of ``by_cell`` hold per-cell counts, residual sums, and sums of curvature times the
    intercept and each feature.
    """

    dense: np.ndarray
    cells: np.ndarray
    by_cell: np.ndarray


def build_complete_block(values: pa.ListArray) -> np.ndarray:
    """Convert equal-length lists to a block, one column each, dropping any with missing values."""
    rows = values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)
    return np.ascontiguousarray(rows[~np.isnan(rows).any(axis=1)].T)


def pack_block(block: np.ndarray) -> dict[str, bytes]:
    """Serialise a block to bytes, downcasting its rows to int8 where that is lossless."""
    downcast = block.clip(-128, 127).astype(np.int8)
    is_narrow = (downcast == block).all(axis=1)
    parts = {
        "is_narrow": is_narrow,
        "narrow": downcast[is_narrow],
        "wide": block[~is_narrow],
    }
    return {name: part.tobytes() for name, part in parts.items()}


def unpack_block(is_narrow: bytes, narrow: bytes, wide: bytes) -> np.ndarray:
    """Deserialise a block produced by :func:`pack_block`."""
    narrow_mask = np.frombuffer(is_narrow, bool)
    downcast = np.frombuffer(narrow, np.int8).reshape(narrow_mask.sum(), -1)
    block = np.empty((len(narrow_mask), downcast.shape[1]))
    block[narrow_mask] = downcast
    block[~narrow_mask] = np.frombuffer(wide).reshape(-1, block.shape[1])
    return block


def compute_likelihood_sums(
    block: np.ndarray, weights: np.ndarray, categories: int = 0
) -> LikelihoodSums:
    """Compute the sums for one block. ``weights`` is ordered as intercept, features, flags."""
    num_terms = len(block) - categories
    labels = block[0]
    design_matrix = block[:num_terms].copy()
    flags = block[num_terms:].astype(np.int64)
    design_matrix[0] = 1
    sign = 1 - 2 * labels
    error_logit = (
        weights[:num_terms] @ design_matrix
        + _sum_flags_per_cell(weights[num_terms:], flags)
    ) * sign
    odds = np.exp(-np.abs(error_logit))
    loss = np.maximum(error_logit, 0).sum() + np.log1p(odds).sum()
    residual = sign * np.where(error_logit > 0, 1, odds) / (1 + odds)
    scaled = design_matrix * (np.sqrt(odds) / (1 + odds))
    hessian = scaled @ scaled.T
    dense = np.concatenate(
        [
            [labels.sum(), loss],
            design_matrix.sum(axis=1),
            design_matrix @ residual,
            hessian.ravel(),
        ]
    )
    if not categories:
        return LikelihoodSums(dense, flags[:, :0], np.empty((2 + num_terms, 0)))
    return LikelihoodSums(
        dense, *_sum_by_cell(flags, [design_matrix[0], residual, *(scaled * scaled[0])])
    )


def merge_sums(parts: Sequence[LikelihoodSums]) -> LikelihoodSums:
    """Merge the partial sums of several blocks."""
    dense, cells, by_cell = zip(*parts)
    return LikelihoodSums(
        sum(dense), *_sum_by_cell(np.hstack(cells), np.hstack(by_cell))
    )


def _sum_by_cell(
    flags: np.ndarray, stats: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    first_indices = cell_ids = np.zeros(flags.shape[1], np.int64)
    for flag_indices in flags:
        _, first_indices, cell_ids = np.unique(
            cell_ids << 32 | flag_indices, return_index=True, return_inverse=True
        )
    return flags[:, first_indices], np.array(
        [np.bincount(cell_ids, stat) for stat in stats]
    )


def _sum_flags_per_cell(by_flag: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """For each cell, sum the values of its flags."""
    return np.append(0, by_flag)[cells].sum(axis=0)


def _sum_cells_per_flag(
    by_cell: np.ndarray, cells: np.ndarray, num_flags: int
) -> np.ndarray:
    """For each flag, sum the values of the cells that contain it."""
    return np.bincount(cells.ravel(), np.tile(by_cell, len(cells)), num_flags + 1)[1:]


class _BlockHessian:
    """A Hessian partitioned into dense-dense, dense-flag and flag-flag blocks."""

    def __init__(
        self, dense: np.ndarray, sums: LikelihoodSums, num_flags: int, scale: float
    ) -> None:
        self._cells = sums.cells
        by_cell = scale * sums.by_cell[2:]
        self._cell_curvature = by_cell[0]
        self._dense = scale * dense
        self._mixed = np.array(
            [_sum_cells_per_flag(stat, self._cells, num_flags) for stat in by_cell]
        )
        self.diagonal = np.append(np.diag(self._dense), self._mixed[0])

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Return the Hessian-vector product."""
        dense, flags = np.split(vector, [len(self._dense)])
        flag_product = dense @ self._mixed + self._among_flags(flags)
        return np.append(self._dense @ dense + self._mixed @ flags, flag_product)

    def solve(self, ridge: np.ndarray, gradient: np.ndarray) -> np.ndarray:
        """Solve ``(Hessian + ridge) x = gradient`` using the Schur complement of the flag block."""
        num_terms = len(self._dense)
        *eliminated, flag_solution = (
            self._solve_flags(ridge[num_terms:], rhs)
            for rhs in (*self._mixed, gradient[num_terms:])
        )
        schur = (
            self._dense
            + np.diag(ridge[:num_terms])
            - self._mixed @ np.transpose(eliminated)
        )
        scale = 1 / np.sqrt((self.diagonal + ridge)[:num_terms])
        scaled_schur = schur * np.outer(scale, scale) + _DAMPING * np.eye(num_terms)
        dense = scale * np.linalg.solve(
            scaled_schur, (gradient[:num_terms] - self._mixed @ flag_solution) * scale
        )
        return np.append(dense, flag_solution - dense @ eliminated)

    def _among_flags(self, vector: np.ndarray) -> np.ndarray:
        by_cell = self._cell_curvature * _sum_flags_per_cell(vector, self._cells)
        return _sum_cells_per_flag(by_cell, self._cells, len(vector))

    def _solve_flags(self, ridge: np.ndarray, rhs: np.ndarray) -> np.ndarray:
        """Solve the flag block by conjugate gradient with a Jacobi preconditioner.

        With a single categorical feature the block is diagonal, so the preconditioner is exact.
        """
        diagonal = self._mixed[0] + ridge
        solution = np.zeros(len(rhs))
        residual = rhs
        direction = residual / diagonal
        norm_sq = residual @ direction
        tolerance = _FLAG_RESIDUAL_TOLERANCE * norm_sq
        while norm_sq > tolerance:
            product = self._among_flags(direction) + ridge * direction
            step_size = norm_sq / (direction @ product)
            solution = solution + step_size * direction
            residual = residual - step_size * product
            norm_sq, prev_norm_sq = residual @ (residual / diagonal), norm_sq
            direction = residual / diagonal + norm_sq / prev_norm_sq * direction
        return solution


class NewtonSolver:
    """Minimises log loss plus ``ridge @ weights**2 / 2``, given the sums at ``weights`` each step.

    Newton steps are invariant to feature scale and correlation, so unscaled or collinear
    features need no more passes than well-conditioned ones.
    """

    def __init__(self, ridge: np.ndarray, start: np.ndarray | None = None) -> None:
        self.ridge = ridge
        self.weights = np.zeros(len(ridge)) if start is None else start
        self.iterations = 0
        self.converged = False
        self.rows = self.positives = 0
        self.totals = np.zeros(len(ridge))
        self.loss = self.objective_at_start = self._best = np.inf
        self._step = np.zeros(len(ridge))

    @property
    def has_both_classes(self) -> bool:
        """Whether the rows seen so far contain both classes."""
        return 0 < self.positives < self.rows

    @property
    def finished(self) -> bool:
        """Whether the solver has converged, reached ``MAX_ITERATIONS``, or found a class missing."""
        missing_class = self.iterations > 0 and not self.has_both_classes
        return self.converged or missing_class or self.iterations >= MAX_ITERATIONS

    @property
    def objective(self) -> float:
        """The penalised loss at ``weights``."""
        return float(self.loss + self.ridge @ self.weights**2 / 2)

    def outcome(self) -> tuple[int, int, list[float], float, float, bool]:
        """Return ``(rows, positives, weights, objective, objective_at_start, converged)``."""
        objectives = self.objective, self.objective_at_start
        return (
            self.rows,
            self.positives,
            self.weights.tolist(),
            *objectives,
            self.converged,
        )

    def advance(self, sums: LikelihoodSums) -> None:
        """Run one iteration, given :func:`compute_likelihood_sums` over all rows at ``weights``."""
        num_terms = len(sums.by_cell) - 2
        num_flags = len(self.weights) - num_terms
        (positives, self.loss), *dense, flat_hessian = np.split(
            sums.dense, [2, 2 + num_terms, 2 + 2 * num_terms]
        )
        self.totals, gradient = (
            np.append(dense_sums, _sum_cells_per_flag(cell_sums, sums.cells, num_flags))
            for dense_sums, cell_sums in zip(dense, sums.by_cell)
        )
        self.rows, self.positives = int(self.totals[0]), int(positives)
        self.iterations += 1
        if not self.has_both_classes:
            return
        hessian_scale = 1.0
        if self.iterations == 1:
            self.objective_at_start = self.objective
            if not self.weights.any():
                gradient, hessian_scale = self._move_to_base_rate(gradient)
        if not self.objective <= self._best * (1 + _NOISE_TOLERANCE):
            self._step = self._step / 2
            self.weights = self.weights - self._step
            return
        self._best = self.objective

        hessian = _BlockHessian(
            flat_hessian.reshape(num_terms, num_terms), sums, num_flags, hessian_scale
        )
        step = -hessian.solve(self.ridge, gradient + self.ridge * self.weights)
        scale = 1 / np.sqrt(hessian.diagonal + self.ridge)
        tolerance = (
            _RELATIVE_STEP_TOLERANCE * np.abs(self.weights)
            + _ABSOLUTE_STEP_TOLERANCE * scale
        )
        self.converged = bool(np.all(np.abs(step) <= tolerance))
        self.loss += gradient @ step + step @ hessian.times(step) / 2
        self.weights, self._step = self.weights + step, step

    def _move_to_base_rate(self, gradient: np.ndarray) -> tuple[np.ndarray, float]:
        """Move from zero weights to the optimal intercept-only model, without another data pass.

        Returns the gradient at the new weights and the scale factor for the Hessian.
        """
        rate = self.positives / self.rows
        self.weights = np.append(np.log(rate / (1 - rate)), self.weights[1:])
        self.loss = -self.rows * (rate * np.log(rate) + (1 - rate) * np.log1p(-rate))
        return gradient + (rate - 0.5) * self.totals, 4 * rate * (1 - rate)
