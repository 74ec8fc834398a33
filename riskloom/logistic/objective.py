"""Training objective and its derivatives. A weight vector always ends with the bias, which is never penalised."""

from collections.abc import Generator
from dataclasses import dataclass
from functools import partial

import numpy as np

from riskloom.evaluation.metrics import MIN_PROBABILITY
from riskloom.logistic.blocks import DenseBlock, Request

MAX_MARGIN = 500.0
# Elements per tile (rows times weight vectors), small enough to fit in the CPU cache.
_TILE_SIZE = 65_536


@dataclass
class LossEvaluation:
    """The unpenalised mean loss and its gradient at several weight vectors, and its Hessian at some of them."""

    losses: np.ndarray
    gradients: np.ndarray
    hessians: np.ndarray


@dataclass(frozen=True)
class Objective:
    """The weighted mean loss over the ``n_rows`` rows outside the ``held_out`` fold, plus an elastic-net penalty.

    ``class_weights`` average to 1 over those rows. The loss is the focal loss (Lin et al., 2017), which reduces to
    cross-entropy when ``focal_gamma`` is 0.
    """

    n_rows: int
    held_out: int | None
    class_weights: tuple[float, float]
    focal_gamma: float
    l1: float
    l2: float

    def penalty(self, weights: np.ndarray) -> float:
        return float(
            self.l1 * np.abs(weights[:-1]).sum()
            + self.l2 / 2 * weights[:-1] @ weights[:-1]
        )

    def penalty_slope(self, weights: np.ndarray) -> np.ndarray | float:
        """Return a subgradient of the penalty for weight vectors along the last axis."""
        if not self.l1 and not self.l2:
            return 0.0
        subgradient = self.l1 * np.sign(weights) + self.l2 * weights
        subgradient[..., -1] = 0
        return subgradient

    def training_rows(self, block: DenseBlock) -> slice | np.ndarray:
        return slice(None) if self.held_out is None else block.fold != self.held_out

    def rows(self, block: DenseBlock) -> tuple[np.ndarray, np.ndarray]:
        """Return the block's training rows and their sample weights."""
        mask = self.training_rows(block)
        return block.signed[mask], np.where(
            block.positive[mask], self.class_weights[1], self.class_weights[0]
        )

    @staticmethod
    def own_probability(margins: np.ndarray) -> np.ndarray:
        """Return the predicted probability of each row's true class, given its log-odds."""
        odds_against = np.minimum(-margins, MAX_MARGIN)
        np.exp(odds_against, out=odds_against)
        odds_against += 1
        return np.reciprocal(odds_against, out=odds_against)

    def losses(self, p_true: np.ndarray) -> np.ndarray:
        """Return the per-row loss. The focal loss is flat below ``MIN_PROBABILITY``."""
        if not self.focal_gamma:
            return -np.log(p_true)
        return (
            -np.log(np.maximum(p_true, MIN_PROBABILITY))
            * (1 - p_true) ** self.focal_gamma
        )

    def slopes(self, p_true: np.ndarray) -> np.ndarray:
        """Return the first derivative of the loss with respect to the log-odds."""
        if not self.focal_gamma:
            return p_true - 1
        derivatives = (1 - p_true) ** self.focal_gamma * (
            self.focal_gamma * p_true * np.log(p_true) - (1 - p_true)
        )
        return np.where(p_true > MIN_PROBABILITY, derivatives, 0.0)

    def curvatures(self, p_true: np.ndarray) -> np.ndarray:
        """Return the second derivative of the loss with respect to the log-odds.

        For the focal loss, it is negative on badly misclassified rows.
        """
        gamma, q = self.focal_gamma, 1 - p_true
        if not gamma:
            return p_true * q
        return (
            p_true
            * q**gamma
            * (gamma * np.log(p_true) * (q - gamma * p_true) + (2 * gamma + 1) * q)
        )

    def measure(
        self, points: np.ndarray, hessian_idx: np.ndarray
    ) -> Generator[Request, np.ndarray, LossEvaluation]:
        """Request one pass to evaluate the loss and gradient at all ``points``, with Hessians at ``hessian_idx``."""
        n_points, dim = points.shape
        means = (yield partial(self._block_sums, points, hessian_idx)) / max(
            self.n_rows, 1
        )
        losses, gradients, hessians = np.split(
            means, [n_points, n_points + n_points * dim]
        )
        upper = np.triu(hessians.reshape(-1, dim, dim))
        return LossEvaluation(
            losses,
            gradients.reshape(n_points, dim),
            upper + np.triu(upper, 1).transpose(0, 2, 1),
        )

    def _block_sums(
        self, points: np.ndarray, hessian_idx: np.ndarray, block: DenseBlock
    ) -> np.ndarray:
        signed_rows, row_weights = self.rows(block)
        n_points, dim = points.shape
        losses = np.zeros(n_points)
        grads = np.zeros((n_points, dim))
        hessians = np.zeros((len(hessian_idx), dim, dim))
        tile_rows = max(128, _TILE_SIZE // max(n_points, dim))
        for start in range(0, len(signed_rows), tile_rows):
            rows = signed_rows[start : start + tile_rows]
            weights = row_weights[start : start + tile_rows]
            p_true = self.own_probability(points @ rows.T)
            weighted_rows = rows * weights[:, None]
            losses += self.losses(p_true) @ weights
            grads += self.slopes(p_true) @ weighted_rows
            _add_outer_products(
                hessians, self.curvatures(p_true[hessian_idx]), weighted_rows, rows
            )
        return np.concatenate([losses, grads.ravel(), hessians.ravel()])


def _add_outer_products(
    totals: np.ndarray, factors: np.ndarray, left: np.ndarray, right: np.ndarray
) -> None:
    """Add ``sum(factor[r] * outer(left[r], right[r]))`` to each total's upper triangle, using few matrix products."""
    n_matrices, dim, _ = totals.shape
    if n_matrices <= dim // 2:
        for total, factor in zip(totals, factors):
            total += (left.T * factor) @ right
    else:
        for i in range(dim):
            totals[:, i, i:] += factors @ (right[:, i:] * left[:, i, None])
