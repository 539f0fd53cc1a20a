"""Numerical routines used by the model fitting tasks.

A :class:`Shard` holds a subset of a model's training rows and evaluates the log-loss on them. An
optimizer holds a slice of the model's coefficients. After each evaluation, ``summarize`` reduces the
slice to a few statistics and ``advance`` takes a step using their sum across all slices, so no step
needs the full coefficient vector.
"""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa


class Counts(NamedTuple):
    """The total row count, the click count and the row count per token."""

    rows: float
    clicks: float
    per_token: np.ndarray


class Evaluation(NamedTuple):
    """The log-loss, bias and residuals (overall and per token), each summed over rows."""

    loss: float
    bias: float
    residual: float
    per_token: np.ndarray


class Variant(NamedTuple):
    """Settings for one of several fits on the same rows: an ``l2`` override, and the token positions and fold to exclude."""

    l2: float | None = None
    without_places: tuple[int, ...] = ()
    without_fold: int | None = None

    def options(self, model: pa.Scalar) -> dict:
        return model["options"].as_py() | ({} if self.l2 is None else {"l2": self.l2})


# Variants keyed by the name of their output coefficient column.
Variants = Mapping[str, Variant]
DEFAULT_VARIANTS = {"coeff": Variant()}


@dataclass
class Shard:
    """Training rows as arrays. ``slots[r, f]`` is the index, in ``[0, size)``, of the f-th token of row r."""

    # Process rows in blocks so that intermediate arrays fit in the CPU cache.
    BLOCK_ROWS = 2048

    slots: np.ndarray
    size: int
    copies: np.ndarray
    click: np.ndarray
    offset: np.ndarray
    fold: np.ndarray | None = None

    @classmethod
    def encode(cls, batches: Iterable[pa.RecordBatch]) -> tuple["Shard", pa.Array]:
        """Dictionary-encode the tokens and return the shard and its vocabulary. Raw strings are released per batch."""
        token_chunks, numeric_chunks = [], []
        for batch in batches:
            token_chunks.append(batch["tokens"].flatten().dictionary_encode())
            numeric_cols = [
                name
                for name in ("copies", "click", "offset", "fold")
                if name in batch.schema.names
            ]
            numeric_chunks.append(
                np.array([batch[name].to_numpy() for name in numeric_cols])
            )
        encoded_tokens = (
            pa.chunked_array(token_chunks).unify_dictionaries().combine_chunks()
        )
        numeric_values = np.hstack(numeric_chunks)
        slots = encoded_tokens.indices.to_numpy().reshape(numeric_values.shape[1], -1)
        return (
            cls(slots, len(encoded_tokens.dictionary), *numeric_values),
            encoded_tokens.dictionary,
        )

    def only(self, variant: Variant) -> "Shard":
        """Filter to the rows and tokens used by a variant, preserving token indices."""
        row_filter = (
            slice(None)
            if variant.without_fold is None
            else self.fold != variant.without_fold
        )
        slots = self.slots[row_filter]
        if variant.without_places:
            slots = slots.take(
                np.delete(np.arange(slots.shape[1]), variant.without_places), axis=1
            )
        return Shard(
            slots,
            self.size,
            self.copies[row_filter],
            self.click[row_filter],
            self.offset[row_filter],
        )

    def renumbered(self) -> tuple["Shard", np.ndarray]:
        """Return the shard reindexed without unused tokens, and a mask of the tokens retained."""
        used_mask = np.zeros(self.size, bool)
        used_mask[self.slots] = True
        if used_mask.all():
            return self, used_mask
        return (
            replace(
                self,
                slots=(used_mask.cumsum(dtype=np.int32) - 1)[self.slots],
                size=int(used_mask.sum()),
            ),
            used_mask,
        )

    def count(self) -> Counts:
        token_counts = np.zeros(self.size)
        for slots, copies, _, _ in self._blocks():
            _add_to_tokens(token_counts, slots, copies)
        return Counts(self.copies.sum(), self.copies @ self.click, token_counts)

    def evaluate(self, bias: float, coeffs: np.ndarray) -> Evaluation:
        loss = 0.0
        residual_sum = 0.0
        token_residuals = np.zeros(self.size)
        for slots, copies, click, offset in self._blocks():
            logit = (
                coeffs.take(slots, mode="clip") @ np.ones(slots.shape[1])
                + offset
                + bias
            )
            softplus = np.maximum(logit, 0) + np.log1p(np.exp(-np.abs(logit)))
            residuals = copies * (np.exp(logit - softplus) - click)
            loss += copies @ (softplus - click * logit)
            residual_sum += residuals.sum()
            _add_to_tokens(token_residuals, slots, residuals)
        return Evaluation(loss, bias * self.copies.sum(), residual_sum, token_residuals)

    def _blocks(self) -> Iterator[tuple[np.ndarray, ...]]:
        for start in range(0, len(self.slots), self.BLOCK_ROWS):
            block = slice(start, start + self.BLOCK_ROWS)
            yield self.slots[block].astype(np.intp), self.copies[block], self.click[
                block
            ], self.offset[block]


class GradientDescent:
    """Full-batch gradient descent for a fixed number of steps, starting from zero weights."""

    has_optimum = converged = True
    is_ridge = False

    def __init__(self, counts: Counts, owns_bias: bool, steps: int, rate: float):
        self.owns_bias = owns_bias
        self.steps_left = steps
        self.rate = rate / counts.rows
        self.bias = 0.0
        self.coeffs = np.zeros(len(counts.per_token))

    @property
    def done(self) -> bool:
        return self.steps_left <= 0

    def weights(self) -> tuple[float, np.ndarray]:
        return self.bias * self.owns_bias, self.coeffs

    def summarize(self, evaluation: Evaluation) -> np.ndarray:
        self.bias -= self.rate * evaluation.residual
        self.coeffs = self.coeffs - self.rate * evaluation.per_token
        return np.zeros(1)

    def advance(self, summary: np.ndarray) -> None:
        self.steps_left -= 1


class QuasiNewton:
    """L-BFGS on mean log-loss + ``l1 * sum(|w|)`` + ``l2 / 2 * sum(w ** 2)``.

    The search direction is computed from dot products alone (Chen, Wang and Zhou, "Large-scale L-BFGS
    using MapReduce", 2014). The L1 penalty is handled by restricting each step to one orthant
    (OWL-QN; Andrew and Gao, 2007). Vectors store the bias at index 0 and are standardized to speed up
    convergence; penalties and results refer to the unscaled 0/1 indicators.
    """

    MEMORY = 6
    # Backtracking line search: shrink the step until it achieves this fraction of the expected decrease (Armijo).
    SUFFICIENT_GAIN, SHORTENING, SHORTEST_STEP = 1e-4, 3, 1e-6
    # Without regularization the optimum may lie at infinity, so also stop when progress stalls.
    TOLERANCE, USUAL_ITERATIONS, SLOW_PROGRESS = 1e-6, 100, 1e-5
    MAX_ITERATIONS = 5_000
    # Approximate tolerance on a weight's distance from its optimum under L2 regularization.
    ACCURACY = 1e-4

    def __init__(
        self,
        counts: Counts,
        owns_bias: bool,
        l1: float,
        l2: float,
        penalize_bias: bool,
        max_iterations: int = MAX_ITERATIONS,
    ):
        self.rows = counts.rows
        self.owns_bias = owns_bias
        self.l1 = l1
        self.l2 = l2
        self.max_iterations = max_iterations
        self.converged = True
        self.bias_l2 = l2 * penalize_bias
        self.is_ridge = l2 > 0 and not l1
        self.has_optimum = self.bias_l2 > 0 or 0 < counts.clicks < counts.rows
        self.done = not self.has_optimum

        click_rate = (counts.clicks + 0.5) / (counts.rows + 1)
        self.share = counts.per_token / counts.rows
        self.noise = click_rate * (1 - click_rate)
        self.scale = self._standard_units()
        self.tied = np.arange(0)
        self.flat_bias_slope = np.inf
        self.root = self.inverse_root = np.eye(0)

        # ``point`` is the best iterate so far; ``trial`` is the candidate being evaluated.
        self.trial = np.zeros_like(self.scale)
        if owns_bias and not self.bias_l2:
            self.trial[0] = np.log(click_rate / (1 - click_rate)) / self.scale[0]
        self.point = self.trial
        self.value = np.inf
        self.step = 1.0
        self.iterations = 0
        self.gradient = self.trial_gradient = self.direction = np.zeros_like(self.scale)
        self.history = np.zeros((2 * self.MEMORY - 2, len(self.scale)), np.float32)

    def decorrelate(self, token_indices: np.ndarray, covariance: np.ndarray) -> None:
        """Precondition the search by decorrelating the given tokens using their approximate ``covariance``.

        Nearly collinear tokens slow down convergence. Preconditioning does not change the optimum.
        Use only for ridge fits, before the first iteration.
        """
        self.tied, freq, scale = (
            token_indices + 1,
            self.share[token_indices],
            self.scale[token_indices + 1],
        )
        loss_hessian = self.noise * covariance * np.outer(freq > 0, freq > 0)
        hessian = (
            loss_hessian
            + self.l2 * np.eye(len(freq))
            + self.bias_l2 * np.outer(freq, freq)
        )
        self.root = np.linalg.cholesky(hessian * np.outer(scale, scale))
        self.inverse_root = np.linalg.inv(self.root)

    def reopen(self) -> None:
        """Resume from the current solution after weights outside this optimizer have changed."""
        self.done = not (self.has_optimum and self.converged)
        self.point, self.value, self.step = self.trial, np.inf, 1.0
        # Those changes shift the optimal bias, along which the curvature is lower than a strong penalty implies.
        self.flat_bias_slope = (self.noise + self.bias_l2) * self.ACCURACY

    def weights(self) -> tuple[float, np.ndarray]:
        """Return this slice's bias contribution and coefficients at the next point to evaluate."""
        unscaled = self.scale * self._mixed(self.inverse_root.T, self.trial)
        return unscaled[0] - self.share @ unscaled[1:], unscaled[1:]

    def summarize(self, evaluation: Evaluation) -> np.ndarray:
        """Return this slice's partial objective, expected decrease, unconverged weight count and dot products."""
        coeffs = self.weights()[1]
        bias = evaluation.bias / self.rows
        bias_grad = evaluation.residual / self.rows + self.bias_l2 * bias
        coeff_grad = (
            evaluation.per_token / self.rows + self.l2 * coeffs - self.share * bias_grad
        )
        self.trial_gradient = self._mixed(
            self.inverse_root, self.scale * np.append(bias_grad, coeff_grad)
        )

        objective = self.owns_bias * (
            evaluation.loss / self.rows + self.bias_l2 / 2 * bias**2
        )
        objective += self.l1 * np.abs(coeffs).sum() + self.l2 / 2 * (coeffs @ coeffs)
        expected_decrease = self._slope(self.point, self.gradient) @ (
            self.point - self.trial
        )
        basis = self._basis()
        num_unconverged = np.count_nonzero(
            np.abs(self._mixed(self.root, basis[-1])) > self._flat_slope() * self.scale
        )
        num_unconverged += abs(bias_grad) > self.flat_bias_slope
        return np.append(
            [objective, expected_decrease, num_unconverged], basis @ basis.T
        )

    def advance(self, summary: np.ndarray) -> None:
        """Accept or reject the trial point using the sum of all slice summaries, then stop or choose the next one."""
        objective, expected_decrease, num_unconverged = summary[:3]
        if not num_unconverged:
            self.done = True
        elif self.value - objective > max(self.SUFFICIENT_GAIN * expected_decrease, 0):
            self._accept_trial(objective, expected_decrease, summary[3:])
        elif self.step > self.SHORTEST_STEP:
            self.step /= self.SHORTENING
        elif self.history.any():
            self.history, self.step = np.zeros_like(self.history), 1.0
            self.direction = -self._slope(self.point, self.gradient)
        else:
            # Even a small steepest-descent step fails, so the point is optimal to within double precision.
            self.trial, self.done = self.point, True

        if not self.done:
            self.trial = self.point + self.step * self.direction
            if self.l1:
                orthant = np.where(
                    self.point != 0, self.point, -self._slope(self.point, self.gradient)
                )
                self.trial[1:] *= (self.trial * orthant > 0)[1:]

    def _accept_trial(
        self, objective: float, expected_decrease: float, dot_products: np.ndarray
    ) -> None:
        self.iterations += 1
        min_decrease = (
            self.SLOW_PROGRESS
            if self.iterations > self.USUAL_ITERATIONS
            else self.TOLERANCE * objective
        )
        self.done = (
            not (self.l1 or self.l2)
            and max(self.value - objective, expected_decrease) < min_decrease
        )
        if not self.done and self.iterations >= self.max_iterations:
            self.done, self.converged = True, False

        basis = self._basis()
        self.direction = (
            -_two_loop_recursion(dot_products.reshape(len(basis), -1)) @ basis
        )
        self.history = basis[2:-1].astype(np.float32)
        self.point, self.gradient, self.value, self.step = (
            self.trial,
            self.trial_gradient,
            objective,
            1.0,
        )

    def _standard_units(self) -> np.ndarray:
        """Return the per-weight scale factors that give the objective unit initial curvature.

        A scale of 0 fixes a weight at 0. This applies to an unpenalized token present in every row,
        and to a bias owned by another slice.
        """
        token_curvature = (
            self.noise * self.share * (1 - self.share)
            + self.l2
            + self.bias_l2 * self.share**2
        )
        curvature = np.append(
            (self.noise + self.bias_l2) * self.owns_bias, token_curvature
        )
        return np.divide(
            1, np.sqrt(curvature), out=np.zeros_like(curvature), where=curvature > 0
        )

    def _flat_slope(self) -> float:
        """Return the gradient tolerance within which a weight is considered converged."""
        if self.l2:
            return self.l2 * self.ACCURACY
        return self.l1 / 20 if self.l1 else self.TOLERANCE

    def _slope(self, point: np.ndarray, gradient: np.ndarray) -> np.ndarray:
        """Return the gradient including the L1 penalty, using the minimum-norm subgradient for zero weights."""
        if not self.l1:
            return gradient
        scaled_l1 = np.append(0, self.l1 * self.scale[1:])
        return gradient + np.where(
            point != 0,
            scaled_l1 * np.sign(point),
            -np.clip(gradient, -scaled_l1, scaled_l1),
        )

    def _mixed(self, matrix: np.ndarray, vector: np.ndarray) -> np.ndarray:
        """Return ``vector`` with ``matrix`` applied to the entries of the decorrelated tokens."""
        if len(self.tied):
            vector = vector.copy()
            vector[self.tied] = matrix @ vector[self.tied]
        return vector

    def _basis(self) -> np.ndarray:
        """Stack the L-BFGS correction pairs, with the trial's pair last, followed by the trial's pseudo-gradient."""
        point_delta = self.trial - self.point
        grad_delta = (self.trial_gradient - self.gradient) * (point_delta != 0)
        return np.vstack(
            [
                self.history,
                point_delta,
                grad_delta,
                self._slope(self.trial, self.trial_gradient),
            ]
        )


Optimizer = GradientDescent | QuasiNewton


def _add_to_tokens(
    token_sums: np.ndarray, slots: np.ndarray, row_values: np.ndarray
) -> None:
    # Unpickled arrays carry a copy of their dtype, which makes add.at ten times slower; the view avoids this.
    np.add.at(
        token_sums, slots.ravel(), row_values.view(np.float64).repeat(slots.shape[1])
    )


def _two_loop_recursion(gram: np.ndarray) -> np.ndarray:
    """Return the L-BFGS step as coefficients of the basis vectors, given their Gram matrix."""
    pair_indices = [i for i in range(0, len(gram) - 1, 2) if gram[i, i + 1] > 0]
    basis_coeffs, alpha = np.eye(len(gram))[-1], {}
    for i in reversed(pair_indices):
        alpha[i] = gram[i] @ basis_coeffs / gram[i, i + 1]
        basis_coeffs[i + 1] -= alpha[i]
    if pair_indices:
        latest = pair_indices[-1]
        basis_coeffs *= gram[latest, latest + 1] / gram[latest + 1, latest + 1]
    for i in pair_indices:
        basis_coeffs[i] += alpha[i] - gram[i + 1] @ basis_coeffs / gram[i, i + 1]
    return basis_coeffs
