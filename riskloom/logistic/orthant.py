"""Matrix-free orthant-wise L-BFGS (OWL-QN; Andrew and Gao, 2007) for the focal loss, which MLlib does not support.

Each pass over the sparse rows aggregates the loss and gradient of every unconverged model, such as one per fold.
Steps are preconditioned by per-feature curvature, so rare categories converge about as fast as common ones.
"""

from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.logistic.blocks import FAN_IN, CachedBlocks, Optimiser
from riskloom.logistic.descent import Trace
from riskloom.logistic.newton import (
    RELATIVE_TOLERANCE,
    ABSOLUTE_TOLERANCE,
    SUFFICIENT_DECREASE,
)
from riskloom.logistic.objective import Objective
from riskloom.logistic.wide import MAX_ITERATIONS
from riskloom.workspace import cached

LBFGS_HISTORY_SIZE = 10
# Size limit on the partial gradients merged by one task or collect, subject to a minimum fan-in of two.
MERGED_BYTES = 256 << 20


@dataclass
class SparseBlock:
    """Sparse rows for one task, in coordinate (COO) format.

    ``owners`` and ``positions`` hold the row and column index of each non-zero entry. ``signed`` holds the values,
    negated for rows of class 0.
    """

    owners: np.ndarray
    positions: np.ndarray
    signed: np.ndarray
    positive: np.ndarray
    fold: np.ndarray

    def row_weights(self, objective: Objective) -> np.ndarray:
        """Return each row's weight in the mean loss, or 0 for rows in the held-out fold."""
        weights = np.zeros(len(self.positive))
        mask = objective.training_rows(self)
        weights[mask] = np.take(
            objective.class_weights, self.positive[mask].astype(int)
        )
        return weights / max(objective.n_rows, 1)


def minimise_together(
    rows: DataFrame, size: int, runs: Sequence[tuple[Objective, Trace]]
) -> None:
    """Minimise each objective from zero weights, sharing passes over ``sparse_rows`` output with ``size`` features."""
    df = rows.select("label", "fold", F.unwrap_udt("vector").alias("vector"))
    df = df.select("label", "fold", "vector.indices", "vector.values")
    fan_in = max(2, min(FAN_IN, MERGED_BYTES // (8 * (size + 2) * len(runs))))
    with cached(df):
        blocks = CachedBlocks(
            df, df.rdd.getNumPartitions(), partial(_unpack, size), fan_in
        )
        blocks.run(
            [orthant_descent(objective, trace, size + 1) for objective, trace in runs]
        )


def orthant_descent(objective: Objective, trace: Trace, n_weights: int) -> Optimiser:
    penalised = np.arange(n_weights) < n_weights - 1
    l1 = objective.l1 * penalised
    l2 = objective.l2 * penalised

    def evaluate(weights):
        totals = yield partial(_loss_and_gradient, objective, weights)
        return float(totals[0]) + objective.penalty(weights), totals[1:] + l2 * weights

    mean_squares = yield partial(_mean_squares, objective, n_weights)
    preconditioner = 1 / np.where(
        mean_squares > 0, objective.curvatures(0.5) * mean_squares + l2, 1
    )
    weights, history, step_size = (
        np.zeros(n_weights),
        deque(maxlen=LBFGS_HISTORY_SIZE),
        1.0,
    )
    loss, gradient = yield from evaluate(weights)
    for _ in range(MAX_ITERATIONS):
        trace.weights, trace.objective = weights, loss
        trace.losses.append(loss)
        trace.rates.append(step_size)

        # The L1 penalty is linear only within an orthant, so weights that would change sign are clipped to zero.
        pseudo_gradient = np.where(
            weights == 0,
            gradient - gradient.clip(-l1, l1),
            gradient + l1 * np.sign(weights),
        )
        orthant = np.where(weights == 0, -np.sign(pseudo_gradient), np.sign(weights))
        direction = -_apply_inverse_hessian(pseudo_gradient, history, preconditioner)
        step_size = 1.0
        while True:
            if (
                not -step_size * pseudo_gradient @ direction
                > RELATIVE_TOLERANCE * trace.objective + ABSOLUTE_TOLERANCE
            ):
                return
            candidate = weights + step_size * direction
            candidate[(l1 > 0) & (candidate * orthant <= 0)] = 0
            loss, candidate_gradient = yield from evaluate(candidate)
            if loss < trace.objective + SUFFICIENT_DECREASE * min(
                0, pseudo_gradient @ (candidate - weights)
            ):
                break
            step_size /= 2

        # The focal loss is non-convex, and a step with negative curvature would corrupt the Hessian approximation.
        weight_delta = candidate - weights
        grad_delta = (candidate_gradient - gradient) * (candidate != weights)
        if weight_delta @ grad_delta > 0:
            history.append((weight_delta, grad_delta))
        weights, gradient = candidate, candidate_gradient
    raise ArithmeticError(
        f"No minimum in {MAX_ITERATIONS:,} steps; scale the features or add a penalty."
    )


def _apply_inverse_hessian(
    gradient: np.ndarray, history: Sequence[tuple], preconditioner: np.ndarray
) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian, using the L-BFGS two-loop recursion."""
    alphas = []
    for weight_delta, grad_delta in reversed(history):
        alphas.append(weight_delta @ gradient / (weight_delta @ grad_delta))
        gradient = gradient - alphas[-1] * grad_delta
    result = preconditioner * gradient
    if history:
        weight_delta, grad_delta = history[-1]
        result *= (
            weight_delta @ grad_delta / (grad_delta @ (preconditioner * grad_delta))
        )
    for (weight_delta, grad_delta), alpha in zip(history, reversed(alphas)):
        result += (
            alpha - grad_delta @ result / (weight_delta @ grad_delta)
        ) * weight_delta
    return result


def _loss_and_gradient(
    objective: Objective, weights: np.ndarray, block: SparseBlock
) -> np.ndarray:
    p_true = objective.own_probability(
        np.bincount(block.owners, block.signed * weights[block.positions])
    )
    row_weights = block.row_weights(objective)
    gradient_terms = (row_weights * objective.slopes(p_true))[
        block.owners
    ] * block.signed
    return np.append(
        row_weights @ objective.losses(p_true),
        np.bincount(block.positions, gradient_terms, len(weights)),
    )


def _mean_squares(
    objective: Objective, n_weights: int, block: SparseBlock
) -> np.ndarray:
    return np.bincount(
        block.positions,
        block.row_weights(objective)[block.owners] * block.signed**2,
        n_weights,
    )


def _unpack(size: int, batch: pa.RecordBatch) -> Iterator[SparseBlock]:
    """Convert an Arrow batch to a sparse block, appending a constant 1 to each row for the bias."""
    rows = np.arange(len(batch))
    positive = batch["label"].to_numpy() == 1
    row_indices = np.append(batch["indices"].value_parent_indices().to_numpy(), rows)
    col_indices = np.append(
        batch["indices"].flatten().to_numpy(), np.full(len(rows), size)
    )
    values = np.append(batch["values"].flatten().to_numpy(), np.ones(len(rows)))
    signed_values = np.where(positive[row_indices], values, -values)
    yield SparseBlock(
        row_indices, col_indices, signed_values, positive, batch["fold"].to_numpy()
    )
