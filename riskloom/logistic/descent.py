"""Gradient descent configuration and the training history recorded by every optimiser."""

import math
from dataclasses import dataclass, field, replace

import numpy as np

SCHEDULES = ("constant", "step", "exponential", "cosine", "warmup", "decay")
SNAPSHOT_EVERY = 10


@dataclass(frozen=True)
class DescentConfig:
    """Gradient descent hyperparameters and stopping criteria. For stochastic optimisers, an iteration is an epoch.

    Training stops early and restores the best weights after ``patience`` consecutive iterations that fail to improve
    the best loss by more than ``tolerance``. Set ``patience`` to None to disable early stopping.

    The stochastic optimisers hash-partition the table by key into shards of about ``shard_rows`` rows. Each epoch
    trains the shards in parallel and averages the results, so a table that fits in one shard is trained sequentially.
    Larger shards need fewer epochs, but each must fit in a task's memory.
    """

    learning_rate: float = 0.01
    max_iterations: int = 1000
    patience: int | None = 10
    tolerance: float = 1e-5
    schedule: str = "constant"
    decay: float = 0.1
    decay_steps: int = 100
    warmup_steps: int = 100
    momentum: float = 0.0
    nesterov: bool = False
    batch_size: int = 32
    beta1: float = 0.9
    beta2: float = 0.999
    epsilon: float = 1e-8
    seed: int = 42
    shard_rows: int = 16_384

    def __post_init__(self):
        if self.schedule not in SCHEDULES:
            raise ValueError(
                f"Unknown schedule {self.schedule!r}; use one of {', '.join(SCHEDULES)}."
            )
        if min(self.max_iterations, self.batch_size, self.shard_rows) < 1:
            raise ValueError(
                "The iteration limit, the batch size and the shard size must be positive."
            )

    def rate(self, iteration: int) -> float:
        """Return the learning rate for a zero-based iteration."""
        progress = iteration / self.max_iterations
        match self.schedule:
            case "step":
                factor = self.decay ** (iteration // self.decay_steps)
            case "exponential":
                factor = self.decay**progress
            case "cosine":
                factor = (1 + math.cos(math.pi * progress)) / 2
            case "warmup":
                factor = min(1, (iteration + 1) / self.warmup_steps)
            case "decay":
                factor = 1 / (1 + 0.01 * iteration)
            case _:
                factor = 1
        return self.learning_rate * factor

    def step(
        self, velocity: np.ndarray, gradient: np.ndarray, learning_rate: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the weight update and the new velocity, using classical or Nesterov momentum."""
        v_next = self.momentum * velocity - learning_rate * gradient
        return (
            (1 + self.momentum) * v_next - self.momentum * velocity
            if self.nesterov
            else v_next
        ), v_next


@dataclass
class Trace:
    """State of a training run: current weights, per-iteration losses and learning rates, and weight snapshots.

    ``snapshots`` holds the weights after 0, 10, 20, ... updates. ``objective`` is the most recently recorded loss;
    once training ends, it is the loss at ``weights``.
    """

    weights: np.ndarray
    objective: float = math.nan
    losses: list[float] = field(default_factory=list)
    rates: list[float] = field(default_factory=list)
    snapshots: dict[int, np.ndarray] = field(default_factory=dict)
    best: tuple[float, np.ndarray] | None = None
    stale: int = 0

    def copy(self) -> "Trace":
        return replace(
            self,
            losses=[*self.losses],
            rates=[*self.rates],
            snapshots={**self.snapshots},
        )

    def record(
        self, loss: float, learning_rate: float, n_updates: int, tolerance: float = 0.0
    ) -> None:
        """Record the loss at the current weights, reached after ``n_updates`` updates."""
        if not math.isfinite(loss):
            raise ArithmeticError(
                "The loss is no longer finite; scale the features or lower the learning rate."
            )
        self.objective = float(loss)
        self.losses.append(self.objective)
        self.rates.append(learning_rate)
        if n_updates % SNAPSHOT_EVERY == 0:
            self.snapshots[n_updates] = self.weights
        if self.best is None or loss < self.best[0] - tolerance:
            self.best, self.stale = (self.objective, self.weights), 0
        else:
            self.stale += 1

    def out_of_patience(self, patience: int | None) -> bool:
        return patience is not None and self.stale >= patience

    def return_to_best(self) -> None:
        self.objective, self.weights = self.best
