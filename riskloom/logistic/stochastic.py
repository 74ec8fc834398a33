"""Mini-batch, SGD and Adam training with model averaging (Zinkevich et al., 2010).

Each epoch uses every row once. Disjoint random shards train independently from the same starting weights, and their
results are averaged, weighted by row count. An epoch is one Spark job, which also computes the previous epoch's loss
over the full table. Updates are vectorised across the shards in a block.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np

from riskloom.logistic.blocks import DenseBlock, Optimiser
from riskloom.logistic.descent import DescentConfig, Trace
from riskloom.logistic.objective import Objective


@dataclass
class _TrainingState:
    """State carried between epochs. For Adam, ``velocity`` is the first moment and ``squares`` is the second."""

    weights: np.ndarray
    velocity: np.ndarray
    squares: np.ndarray
    n_steps: float


def train_with_model_averaging(
    objective: Objective, descent: DescentConfig, use_adam: bool, trace: Trace
) -> Optimiser:
    state = _TrainingState(
        trace.weights, np.zeros_like(trace.weights), np.zeros_like(trace.weights), 0.0
    )
    trace.snapshots[0] = trace.weights
    for epoch in range(descent.max_iterations + 1):
        totals = yield partial(_train_block, objective, descent, use_adam, state, epoch)
        means = totals / max(objective.n_rows, 1)
        if epoch:
            trace.weights = state.weights
            trace.record(
                means[0] + objective.penalty(state.weights),
                descent.rate(epoch - 1),
                epoch,
                descent.tolerance,
            )
            if trace.out_of_patience(descent.patience):
                break
        state = _TrainingState(*np.split(means[2:], 3), means[1])
    if descent.patience is not None:
        trace.return_to_best()


def _train_block(
    objective: Objective,
    descent: DescentConfig,
    use_adam: bool,
    start: _TrainingState,
    epoch: int,
    block: DenseBlock,
) -> np.ndarray:
    """Train a block for one epoch and return its summed initial loss, then the row-weighted step count and state."""
    signed_rows, row_weights = objective.rows(block)
    if not len(signed_rows):
        return np.zeros(2 + 3 * len(start.weights))
    loss = (
        objective.losses(objective.own_probability(signed_rows @ start.weights))
        @ row_weights
    )

    batches = shuffled_batches(
        block.shard[objective.training_rows(block)], descent, epoch
    )
    batch_sizes = np.count_nonzero(batches >= 0, axis=2)
    scales = (
        np.where(batches >= 0, row_weights[batches], 0.0)
        / np.maximum(batch_sizes, 1)[:, :, None]
    )
    reps = (batches.shape[1], 1)
    weights, velocity, second_moment = (
        np.tile(x, reps) for x in (start.weights, start.velocity, start.squares)
    )
    learning_rate = descent.rate(epoch)
    for step, (batch, scale, sizes) in enumerate(
        zip(batches, scales, batch_sizes), start=1
    ):
        # Shards are sorted by descending size, so exhausted shards are always at the end.
        active = slice(np.count_nonzero(sizes))
        rows = signed_rows[batch[active]]
        dloss = (
            objective.slopes(
                objective.own_probability((rows @ weights[active, :, None])[:, :, 0])
            )
            * scale[active]
        )
        gradient = (dloss[:, None, :] @ rows)[:, 0] + objective.penalty_slope(
            weights[active]
        )
        if use_adam:
            velocity[active] += (1 - descent.beta1) * (gradient - velocity[active])
            second_moment[active] += (1 - descent.beta2) * (
                gradient**2 - second_moment[active]
            )
            timestep = start.n_steps + step
            denominator = (
                np.sqrt(second_moment[active] / (1 - descent.beta2**timestep))
                + descent.epsilon
            )
            weights[active] -= (
                learning_rate
                * velocity[active]
                / (1 - descent.beta1**timestep)
                / denominator
            )
        else:
            update, velocity[active] = descent.step(
                velocity[active], gradient, learning_rate
            )
            weights[active] += update

    n_rows = batch_sizes.sum(axis=0)
    n_steps = n_rows @ (start.n_steps + np.count_nonzero(batch_sizes, axis=0))
    return np.concatenate(
        [[loss, n_steps], n_rows @ weights, n_rows @ velocity, n_rows @ second_moment]
    )


def shuffled_batches(
    shards: np.ndarray, descent: DescentConfig, epoch: int
) -> np.ndarray:
    """Return shuffled row indices shaped (steps, shards, batch size), padded with -1. Rows must be sorted by shard."""
    shard_ids, offsets, sizes = np.unique(shards, return_index=True, return_counts=True)
    batch_size = min(descent.batch_size, sizes.max())
    shuffled = np.full(
        (len(sizes), math.ceil(sizes.max() / batch_size) * batch_size), -1
    )
    for row_indices, i in zip(shuffled, np.argsort(-sizes, kind="stable")):
        rng = np.random.default_rng([descent.seed, epoch, shard_ids[i]])
        row_indices[: sizes[i]] = offsets[i] + rng.permutation(sizes[i])
    return shuffled.reshape(len(sizes), -1, batch_size).transpose(1, 0, 2).copy()
