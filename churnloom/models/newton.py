"""Newton's method for minimizing several convex losses at once, each summed over the rows by Spark."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Mapping
from typing import NamedTuple

import numpy as np

# Far more than any fit has needed, so reaching this limit is treated as an error.
MAX_PASSES = 5000

Points = Mapping[Hashable, np.ndarray]


class ConvergenceError(RuntimeError):
    """Raised when the optimizer fails to converge."""


class LossDerivatives(NamedTuple):
    """The loss, gradient and Hessian at one point."""

    loss: float
    gradient: np.ndarray
    hessian: np.ndarray

    @property
    def step(self) -> np.ndarray:
        """The Newton step to subtract from the current point."""
        return np.linalg.solve(self.hessian, self.gradient)


class NewtonStep(NamedTuple):
    """Like `LossDerivatives`, but with the step solved on an executor to avoid collecting the Hessian."""

    loss: float
    gradient: np.ndarray
    step: np.ndarray


def minimize(
    objective_fn: Callable[[Points], Mapping[Hashable, LossDerivatives | NewtonStep]],
    initial_points: Points,
    tolerance: float,
) -> dict[Hashable, np.ndarray]:
    """Return the point that minimizes each named loss.

    `objective_fn` evaluates all unconverged problems in one pass over the data. A problem converges once
    the predicted loss decrease is at most `tolerance * max(loss, 1)`. A step that increases the loss is
    backtracked and retried in the next pass. Raises `ConvergenceError` if any problem fails to converge.
    """
    trial_points = dict(initial_points)
    best_points = dict(initial_points)
    best_results = {}
    for _ in range(MAX_PASSES):
        if not trial_points:
            break
        for name, current in objective_fn(trial_points).items():
            previous = best_results.get(name)
            if previous is not None and not current.loss <= previous.loss:
                trial_points[name] = _backtrack_step(
                    best_points[name], previous, trial_points[name], current
                )
                continue
            step = current.step
            best_points[name], best_results[name] = trial_points[name], current
            trial_points[name] = best_points[name] - step
            if current.gradient @ step <= tolerance * max(current.loss, 1):
                best_points[name] = trial_points.pop(name)
    if trial_points:
        raise ConvergenceError(
            f"No minimum after {MAX_PASSES} passes for {list(trial_points)}"
        )
    return best_points


def _backtrack_step(
    start: np.ndarray,
    before: LossDerivatives | NewtonStep,
    end: np.ndarray,
    after: LossDerivatives | NewtonStep,
) -> np.ndarray:
    """Return the next trial point by quadratic interpolation, clipped to 10-50% of the rejected step."""
    slope = before.gradient @ (end - start)
    step_fraction = -slope / (2 * (after.loss - before.loss - slope))
    return start + np.clip(np.nan_to_num(step_fraction), 0.1, 0.5) * (end - start)
