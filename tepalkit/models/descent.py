"""Minimise a smooth loss using the same steps as MLlib, whose optimisers do not accept a Python loss function.

This module only handles parameter vectors. Each loss evaluation needs a distributed pass over the data, so optimisers
yield their parameters and receive the loss from the caller. This lets several optimisers share one pass.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Generator, Mapping, Sequence
from typing import NamedTuple

import numpy as np

# A loss and its gradient.
LossAndGradient = tuple[float, np.ndarray]
# Yields parameters, receives their loss and gradient, and returns the final parameters.
Optimizer = Generator[np.ndarray, LossAndGradient, np.ndarray]
# Evaluates a batch of parameter vectors. Inputs and results are both keyed by optimiser index.
BatchLossFunction = Callable[[Mapping[int, np.ndarray]], dict[int, LossAndGradient]]

TOLERANCE = 1e-6
REMEMBERED_MOVES, REMEMBERED_LOSSES = 10, 20
# Strong Wolfe constants: c1 (sufficient decrease) and c2 (curvature).
MIN_GAIN, MAX_SLOPE = 1e-4, 0.9
MAX_TRIES = 10


class _LineSearchPoint(NamedTuple):
    """The loss and its derivatives at a given ``step`` along the search direction."""

    step: float
    loss: float
    slope: float
    gradient: np.ndarray


def run_optimizers(
    batch_loss_fn: BatchLossFunction, optimizers: Sequence[Optimizer]
) -> list[np.ndarray]:
    """Run the optimisers together and return their final parameters. Batching does not change their steps."""
    pending = dict(enumerate(map(next, optimizers)))
    results = {}
    while pending:
        for index, loss_and_gradient in batch_loss_fn(pending).items():
            try:
                pending[index] = optimizers[index].send(loss_and_gradient)
            except StopIteration as stop:
                results[index] = stop.value
                del pending[index]
    return [results[index] for index in range(len(optimizers))]


def gradient_descent(
    params: np.ndarray, max_iterations: int, step_size: float
) -> Optimizer:
    for iteration in range(max_iterations):
        _, gradient = yield params
        update = step_size * gradient
        params = params - update
        if iteration and np.linalg.norm(update) < TOLERANCE * max(
            np.linalg.norm(params), 1
        ):
            break
    return params


def l_bfgs(params: np.ndarray, max_iterations: int) -> Optimizer:
    """Run L-BFGS, stopping early if the gradient vanishes, the loss plateaus or a steepest-descent line search fails."""
    loss, gradient = yield params
    history = deque(maxlen=REMEMBERED_MOVES)
    losses = deque([np.inf], REMEMBERED_LOSSES)
    loss_tol = TOLERANCE * loss
    for iteration in range(max_iterations):
        if (
            np.linalg.norm(gradient) <= max(TOLERANCE * loss, 1e-8)
            or max(losses) - loss <= loss_tol
        ):
            break
        direction = _lbfgs_direction(gradient, history)
        initial_step = 1.0 if iteration else 1 / np.linalg.norm(direction)
        start = _LineSearchPoint(0.0, loss, gradient @ direction, gradient)
        if accepted := (
            yield from _line_search(params, direction, start, initial_step)
        ):
            history.append((accepted.step * direction, accepted.gradient - gradient))
            params = params + accepted.step * direction
            loss = accepted.loss
            gradient = accepted.gradient
            losses.append(loss)
        elif history:
            history.clear()
        else:
            break
    return params


def _lbfgs_direction(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the search direction from recent parameter and gradient deltas using the L-BFGS two-loop recursion."""
    direction, alphas = -gradient, []
    for param_delta, grad_delta in reversed(history):
        alphas.append(param_delta @ direction / (param_delta @ grad_delta))
        direction -= alphas[-1] * grad_delta
    if history:
        param_delta, grad_delta = history[-1]
        direction *= param_delta @ grad_delta / (grad_delta @ grad_delta)
    for param_delta, grad_delta in history:
        direction += (
            alphas.pop() - grad_delta @ direction / (param_delta @ grad_delta)
        ) * param_delta
    return direction


def _line_search(
    params: np.ndarray, direction: np.ndarray, start: _LineSearchPoint, step: float
) -> Generator[np.ndarray, LossAndGradient, _LineSearchPoint | None]:
    """Return a point meeting the strong Wolfe conditions, or ``None`` (Nocedal and Wright, algorithms 3.5 and 3.6)."""
    best = start
    bracket_end = None
    tries_left = MAX_TRIES
    while tries_left and np.isfinite(step):
        loss, gradient = yield params + step * direction
        point = _LineSearchPoint(step, loss, gradient @ direction, gradient)
        was_unbracketed = bracket_end is None
        if not (
            loss <= start.loss + MIN_GAIN * step * start.slope and loss < best.loss
        ):
            bracket_end = point
        elif abs(point.slope) <= MAX_SLOPE * abs(start.slope):
            return point
        else:
            if (
                point.slope * (1 if was_unbracketed else bracket_end.step - best.step)
                >= 0
            ):
                bracket_end = best
            best = point
        tries_left = MAX_TRIES if was_unbracketed and bracket_end else tries_left - 1
        step = _cubic_interpolate(best, bracket_end) if bracket_end else 1.5 * step
    return None


@np.errstate(all="ignore")
def _cubic_interpolate(*ends: _LineSearchPoint) -> float:
    """Return the step that minimises the cubic through two points, clamped to the middle 80% of their interval."""
    left, right = sorted(ends, key=lambda point: point.step)
    width = right.step - left.step
    d1 = left.slope + right.slope - 3 * (right.loss - left.loss) / width
    d2 = np.sqrt(d1**2 - left.slope * right.slope)
    fraction_from_right = (right.slope + d2 - d1) / (right.slope - left.slope + 2 * d2)
    return right.step - width * np.clip(fraction_from_right, 0.1, 0.9)
