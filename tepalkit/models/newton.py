"""Newton solver for logistic regression, intended for high-precision or warm-started fits.

MLlib starts every fit from scratch and needs about a hundred passes to converge. Here, one pass sums
the loss, gradient and Hessian, none of which depends on the penalty. The first fit takes about ten
passes, and a warm-started fit with a similar penalty takes one or two.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from tepalkit.operators.batch_sums import sum_over_batches

# Shifting all intercepts equally leaves the probabilities unchanged, so the undamped Hessian is singular.
RELATIVE_DAMPING, MIN_DAMPING = 1e-10, 1e-14
# Maximum change to any parameter per step, since a rare class can have near-zero curvature.
MAX_STEP_SIZE = 8.0
# Reweighting stops once all weight changes are below NEGLIGIBLE; weights below it are set to 0.
MAX_REWEIGHTINGS, NEGLIGIBLE = 1000, 1e-10


@dataclass(frozen=True)
class QuadraticApproximation:
    """Second-order Taylor expansion of the mean log loss around ``terms`` (each class's intercept and weights)."""

    terms: np.ndarray
    loss: float
    gradient: np.ndarray
    hessian: np.ndarray

    def loss_at(self, terms: np.ndarray) -> float:
        step = terms - self.terms
        return self.loss + step @ self.gradient + step @ self.hessian @ step / 2

    def minimiser(self, l1: np.ndarray, l2: np.ndarray) -> np.ndarray:
        """Minimise the penalised approximation, treating L1 as a reweighted ridge penalty of ``l1 / |weight|``."""
        damping = max(RELATIVE_DAMPING * self.hessian.trace(), MIN_DAMPING)
        damped_hessian = self.hessian + damping * np.eye(len(self.terms))
        rhs = damped_hessian @ self.terms - self.gradient
        terms = np.linalg.solve(damped_hessian + np.diag(l1 + l2), rhs)
        for _ in range(MAX_REWEIGHTINGS):
            ridge = l2 + l1 / np.maximum(abs(terms), NEGLIGIBLE)
            previous_terms = terms
            terms = np.linalg.solve(damped_hessian + np.diag(ridge), rhs)
            if abs(terms - previous_terms).max(initial=0, where=l1 > 0) < NEGLIGIBLE:
                break
        return np.where(abs(terms) > NEGLIGIBLE, terms, 0.0)


class NewtonSolver:
    """Fits ``rows`` of class index, sample weight and features; ``class_sizes`` holds each class's total weight."""

    def __init__(
        self, rows: DataFrame, class_sizes: list[int], partitions: int | None = None
    ) -> None:
        self._rows = rows
        self._partitions = partitions
        self._size = sum(class_sizes)
        self._start = np.zeros((len(class_sizes), len(rows.columns) - 1))
        self._start[:, 0] = np.log(class_sizes)
        self._reached: QuadraticApproximation | None = None

    def minimise(
        self,
        reg_param: float,
        elastic_net: float,
        max_iterations: int,
        tolerance: float,
    ) -> tuple[np.ndarray, float]:
        """Iterate until the predicted improvement is below ``tolerance`` or ``max_iterations`` is reached.

        Return the coefficients (one row per class) and the final objective.
        """
        is_weight = np.arange(self._start.size) % self._start.shape[1] > 0
        l1 = reg_param * elastic_net * is_weight
        l2 = reg_param * (1 - elastic_net) * is_weight

        def penalty(terms: np.ndarray) -> float:
            return l1 @ abs(terms) + l2 @ terms**2 / 2

        current = self._reached or self._expand(self._start.ravel())
        target = current.minimiser(l1, l2)
        for _ in range(max_iterations):
            step = target - current.terms
            candidate = self._expand(
                current.terms + step / max(1.0, abs(step).max() / MAX_STEP_SIZE)
            )
            if (
                candidate.loss + penalty(candidate.terms)
                > current.loss + penalty(current.terms) + tolerance
            ):
                target = (current.terms + candidate.terms) / 2
                continue
            current = candidate
            target = candidate.minimiser(l1, l2)
            if (
                current.loss
                + penalty(current.terms)
                - current.loss_at(target)
                - penalty(target)
                < tolerance
            ):
                break
        self._reached = current
        return current.terms.reshape(self._start.shape), float(
            current.loss + penalty(current.terms)
        )

    def _expand(self, terms: np.ndarray) -> QuadraticApproximation:
        coef = terms.reshape(self._start.shape)
        sums = sum_over_batches(
            self._rows,
            lambda *columns: _loss_gradient_hessian(coef, *columns),
            self._partitions,
        )
        (loss,), gradient, hessian = np.split(sums / self._size, [1, 1 + terms.size])
        return QuadraticApproximation(
            terms, loss, gradient, hessian.reshape(terms.size, terms.size)
        )


def _loss_gradient_hessian(
    terms: np.ndarray, labels: np.ndarray, weights: np.ndarray, *inputs: np.ndarray
) -> np.ndarray:
    """Return one batch's weighted log loss, gradient and Hessian, flattened and concatenated in that order."""
    design = np.stack([np.ones(len(labels)), *inputs])
    one_hot = labels == np.arange(len(terms))[:, None]
    logits = terms @ design
    logits -= logits.max(axis=0)
    exp_logits = np.exp(logits)
    probs = exp_logits / exp_logits.sum(axis=0)

    loss = (np.log(exp_logits.sum(axis=0)) - (logits * one_hot).sum(axis=0)) @ weights
    gradient = ((probs - one_hot) * weights) @ design.T
    design *= np.sqrt(weights)
    weighted_design = (probs[:, None] * design).reshape(terms.size, -1)
    block_diag_mask = np.kron(np.eye(len(terms)), np.ones((len(design), len(design))))
    hessian = (
        np.tile(weighted_design @ design.T, len(terms)) * block_diag_mask
        - weighted_design @ weighted_design.T
    )
    return np.concatenate([[loss], gradient.ravel(), hessian.ravel()])
