"""Full-batch gradient descent that takes hundreds of steps per pass.

A naive implementation runs one Spark job per step. Here, upcoming steps are simulated on a local surrogate of the
loss, and one pass evaluates the true loss and gradient at all the predicted weights. A step is accepted only if its
weights are within ``PREDICTION_TOLERANCE`` of a point evaluated on the full table; the Hessian corrects for the
residual. The path therefore matches standard gradient descent, and a poor prediction only costs time.
"""

from dataclasses import dataclass, replace

import numpy as np

from riskloom.logistic.blocks import Optimiser
from riskloom.logistic.descent import DescentConfig, Trace
from riskloom.logistic.objective import LossEvaluation, Objective

PREDICTION_TOLERANCE = 1e-7
# Until consecutive simulated paths agree within this tolerance, only every STRIDE-th step is evaluated.
CONVERGENCE_TOLERANCE = 1e-3
STRIDE = 8
MAX_SPARSE_PASSES = 6
MAX_LOOKAHEAD = 1024
MAX_HESSIAN_BYTES = 4 << 20


def gradient_descent(
    objective: Objective, config: DescentConfig, trace: Trace
) -> Optimiser:
    stepper = _DescentStepper(objective, config, trace, np.zeros_like(trace.weights))
    max_steps = min(
        MAX_LOOKAHEAD,
        STRIDE * max(1, MAX_HESSIAN_BYTES // (8 * len(trace.weights) ** 2)),
    )
    lookahead, sparse_passes = max_steps, 0
    path, dense = trace.weights[None], True
    while True:
        surrogate = yield from _PathSurrogate.along(
            objective, path, stepper.iteration, dense
        )
        while not stepper.finished and surrogate.confirms(
            stepper.iteration, trace.weights
        ):
            stepper.advance(surrogate)
        if stepper.finished:
            return
        if dense and len(path) > 1:
            # Reduce the lookahead when predictions keep failing, as they do when the step size is unstable.
            n_accepted = stepper.iteration - surrogate.iterations[0]
            lookahead = (
                min(max_steps, 2 * lookahead)
                if n_accepted >= len(path)
                else max(2, n_accepted, lookahead // 2)
            )
        path = stepper.rehearse(surrogate, lookahead)
        dense = (
            len(path) <= STRIDE
            or sparse_passes >= MAX_SPARSE_PASSES
            or surrogate.foresaw(stepper.iteration, path)
        )
        sparse_passes = 0 if dense else sparse_passes + 1


@dataclass
class _PathSurrogate:
    """Approximates the loss and gradient near a simulated path from evaluations along it."""

    iterations: np.ndarray
    points: np.ndarray
    curved_iterations: np.ndarray
    found: LossEvaluation

    @classmethod
    def along(
        cls, objective: Objective, path: np.ndarray, first_iteration: int, dense: bool
    ):
        hessian_steps = np.unique(
            [*range(0, len(path), STRIDE if len(path) > STRIDE else 1), len(path) - 1]
        )
        eval_steps = np.arange(len(path)) if dense else hessian_steps
        evaluation = yield from objective.measure(
            path[eval_steps], np.searchsorted(eval_steps, hessian_steps)
        )
        return cls(
            first_iteration + eval_steps,
            path[eval_steps],
            first_iteration + hessian_steps,
            evaluation,
        )

    def _nearest(self, iteration: int) -> int:
        return int(np.abs(self.iterations - iteration).argmin())

    def _hessian(self, iteration: float) -> np.ndarray:
        position = np.interp(
            iteration, self.curved_iterations, np.arange(len(self.curved_iterations))
        )
        before = self.found.hessians[int(position)]
        after = self.found.hessians[int(np.ceil(position))]
        return before + (after - before) * (position % 1)

    def confirms(self, iteration: int, weights: np.ndarray) -> bool:
        return (
            np.abs(weights - self.points[self._nearest(iteration)]).max()
            <= PREDICTION_TOLERANCE
        )

    def foresaw(self, first_iteration: int, path: np.ndarray) -> bool:
        """Return whether a new simulated path is close enough to the evaluated one to justify evaluating every step."""
        steps = self.iterations - first_iteration
        overlap = (steps >= 0) & (steps < len(path))
        covered = steps[-1] + STRIDE >= len(path) - 1
        return (
            covered
            and np.abs(path[steps[overlap]] - self.points[overlap]).max(initial=0)
            <= CONVERGENCE_TOLERANCE
        )

    def predict(self, iteration: int, weights: np.ndarray) -> tuple[float, np.ndarray]:
        i = self._nearest(iteration)
        offset = weights - self.points[i]
        grad_delta = self._hessian((iteration + self.iterations[i]) / 2) @ offset
        return (
            self.found.losses[i] + (self.found.gradients[i] + grad_delta / 2) @ offset,
            self.found.gradients[i] + grad_delta,
        )


@dataclass
class _DescentStepper:
    """Runs gradient descent. Each iteration computes the loss, checks the stopping criteria and updates the weights."""

    objective: Objective
    descent: DescentConfig
    trace: Trace
    velocity: np.ndarray
    iteration: int = 0
    finished: bool = False

    def advance(self, surrogate: _PathSurrogate) -> None:
        trace, weights = self.trace, self.trace.weights
        loss, gradient = surrogate.predict(self.iteration, weights)
        loss += self.objective.penalty(weights)
        if self.iteration == self.descent.max_iterations:
            trace.objective, self.finished = float(loss), True
            return
        rate = self.descent.rate(self.iteration)
        trace.record(loss, rate, self.iteration, self.descent.tolerance)
        if trace.out_of_patience(self.descent.patience):
            trace.return_to_best()
            self.finished = True
            return
        update, self.velocity = self.descent.step(
            self.velocity, gradient + self.objective.penalty_slope(weights), rate
        )
        trace.weights = weights + update
        self.iteration += 1

    def rehearse(self, surrogate: _PathSurrogate, n_steps: int) -> np.ndarray:
        """Simulate up to ``n_steps`` on the surrogate, stopping if training ends, and return each step's weights."""
        simulator = replace(self, trace=self.trace.copy())
        path = []
        while not simulator.finished and len(path) < n_steps:
            path.append(simulator.trace.weights)
            simulator.advance(surrogate)
            # A quadratic surrogate can diverge where the true loss would not; later steps are not worth evaluating.
            if (
                not 0
                <= simulator.trace.objective
                <= 2 * max(self.trace.objective, self.trace.losses[0])
            ):
                break
        return np.array(path)
