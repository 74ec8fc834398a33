"""Proximal Newton solver (Lee, Sun and Saunders, 2014).

Each pass aggregates the loss, gradient and Hessian; the step then minimises the quadratic approximation plus the
exact penalty. It converges in about six passes, where quasi-Newton methods take dozens, and is suitable for up to
about a thousand features.
"""

from contextlib import suppress

import numpy as np

from riskloom.logistic.blocks import Optimiser
from riskloom.logistic.descent import Trace
from riskloom.logistic.objective import Objective

MAX_STEPS = 100
# Training stops when a step's predicted decrease is below this fraction of the objective.
RELATIVE_TOLERANCE = 1e-9
ABSOLUTE_TOLERANCE = 1e-14
SUFFICIENT_DECREASE = 1e-4
DAMPING_FACTORS = 10.0 ** np.arange(-10, 10)


def newton(objective: Objective, trace: Trace) -> Optimiser:
    def evaluate(weights):
        result = yield from objective.measure(weights[None], np.array([0]))
        return (
            result.losses[0] + objective.penalty(weights),
            result.gradients[0],
            result.hessians[0],
        )

    loss, gradient, hessian = yield from evaluate(trace.weights)
    trace.record(loss, 1.0, 0)
    for n_updates in range(1, MAX_STEPS + 1):
        start = trace.weights
        direction = (
            _minimize_quadratic_model(
                start, gradient, _make_positive_definite(hessian), objective
            )
            - start
        )
        predicted_decrease = (
            objective.penalty(start)
            - objective.penalty(start + direction)
            - gradient @ direction
        )
        step_size = 1.0
        while True:
            if (
                not step_size * predicted_decrease
                > RELATIVE_TOLERANCE * trace.objective + ABSOLUTE_TOLERANCE
            ):
                return
            loss, gradient, hessian = yield from evaluate(start + step_size * direction)
            if (
                loss
                <= trace.objective
                - SUFFICIENT_DECREASE * step_size * predicted_decrease
            ):
                break
            step_size /= 2
        trace.weights = start + step_size * direction
        trace.record(loss, step_size, n_updates)
    raise ArithmeticError(
        f"No minimum was reached in {MAX_STEPS} Newton steps; scale the features or add a penalty."
    )


def _make_positive_definite(hessian: np.ndarray) -> np.ndarray:
    """Return the Hessian with just enough diagonal damping to make it positive definite.

    Duplicate or constant features make it singular, and the focal loss can make it indefinite.
    """
    diagonal = np.abs(np.diag(hessian))
    scale = np.diag(np.where(diagonal > 0, diagonal, 1.0))
    for damping in DAMPING_FACTORS:
        with suppress(np.linalg.LinAlgError):
            np.linalg.cholesky(hessian + damping * scale)
            return hessian + 2 * damping * scale
    raise ArithmeticError("The curvature of the loss is unusable; scale the features.")


def _minimize_quadratic_model(
    start: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, objective: Objective
) -> np.ndarray:
    """Minimise the quadratic model plus the penalty, using an active-set method when there is an L1 term."""
    penalised = np.arange(len(start)) < len(start) - 1
    l1 = objective.l1 * penalised
    l2 = objective.l2 * penalised
    model_hessian = hessian + np.diag(l2)
    start_gradient = gradient + l2 * start
    if not objective.l1:
        return start - np.linalg.solve(model_hessian, start_gradient)

    def evaluate_model(weights):
        delta = weights - start
        return (
            start_gradient @ delta
            + delta @ model_hessian @ delta / 2
            + l1 @ np.abs(weights)
        )

    weights = start
    for _ in range(10 * len(start)):
        model_gradient = start_gradient + model_hessian @ (weights - start)
        sign = (
            np.where(weights != 0, np.sign(weights), -np.sign(model_gradient))
            * penalised
        )
        active = (weights != 0) | (np.abs(model_gradient) > l1) | ~penalised
        while True:
            step = np.zeros(len(start))
            step[active] = -np.linalg.solve(
                model_hessian[np.ix_(active, active)],
                (model_gradient + l1 * sign)[active],
            )
            wrong_sign = (weights == 0) & (step * sign < 0)
            if not wrong_sign.any():
                break
            active &= ~wrong_sign

        # No weight may change sign. Either clip those that would to zero, or end the step at the first zero crossing.
        crosses_zero = (weights + step) * sign < 0
        candidates = [np.where(crosses_zero, 0.0, weights + step)]
        if crosses_zero.any():
            breakpoints = np.where(
                crosses_zero, -weights / np.where(crosses_zero, step, 1.0), np.inf
            )
            candidates.append(
                np.where(
                    breakpoints <= breakpoints.min(),
                    0.0,
                    weights + breakpoints.min() * step,
                )
            )
        weights, previous_value = min(candidates, key=evaluate_model), evaluate_model(
            weights
        )
        if (
            not crosses_zero.any()
            and previous_value - evaluate_model(weights) <= ABSOLUTE_TOLERANCE
        ):
            break
    return weights
