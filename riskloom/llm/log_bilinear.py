"""A log-bilinear next-symbol model (Mnih and Hinton 2007), trained by noise-contrastive estimation (NCE).

Context embeddings are multiplied by position-specific matrices and summed into a prediction vector. A symbol's score
is the dot product of its target embedding and that prediction, plus its bias. Training only discriminates the true
symbol from a few noise samples (Mnih and Teh 2012), but probabilities always use the full softmax over all symbols.
"""

import numpy as np

from riskloom.llm.batches import run_starts

# Number of examples that share the same noise samples, so the noise can be scored with a matrix multiplication.
NOISE_GROUP_SIZE = 32
NORMALIZATION_BATCH_SIZE = 128


class LogBilinear:
    """Model parameters as views into a flat ``weights`` vector. Context symbol ``n_symbols`` pads the start of text."""

    def __init__(
        self, weights: np.ndarray, n_symbols: int, context_size: int, dimensions: int
    ):
        self.weights = weights
        self.sizes = (n_symbols, context_size, dimensions)
        split_indices = (
            np.cumsum([n_symbols + 1, context_size * dimensions]) * dimensions
        )
        contexts, positions, targets = np.split(weights, split_indices)
        self.contexts = contexts.reshape(-1, dimensions)
        self.positions = positions.reshape(-1, dimensions)
        self.targets = targets.reshape(n_symbols, dimensions + 1)

    def __reduce__(self):
        return type(self), (self.weights, *self.sizes)

    @classmethod
    def unigram(
        cls, unigram_probs: np.ndarray, context_size: int, dimensions: int, seed: int
    ) -> "LogBilinear":
        """Create the initial model for training, which predicts ``unigram_probs`` regardless of context."""
        contexts = np.random.default_rng(seed).normal(
            0, 0.1, (len(unigram_probs) + 1, dimensions)
        )
        positions = np.tile(np.eye(dimensions), (context_size, 1))
        targets = np.column_stack(
            [np.zeros((len(unigram_probs), dimensions)), np.log(unigram_probs)]
        )
        weights = np.concatenate(
            [contexts, positions, targets], axis=None, dtype=np.float32
        )
        return cls(weights, len(unigram_probs), context_size, dimensions)

    def with_weights(self, weights: np.ndarray) -> "LogBilinear":
        return type(self)(weights.astype(np.float32), *self.sizes)

    def log_probabilities(
        self, contexts: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        """Return each symbol's natural log-probability given its context. Each distinct context is normalised once."""
        codes = np.ravel_multi_index(
            contexts.T, [len(self.contexts)] * contexts.shape[1]
        )
        codes, context_ids = np.unique(codes, return_inverse=True)
        unique_contexts = np.column_stack(
            np.unravel_index(codes, [len(self.contexts)] * contexts.shape[1])
        )
        predictions = self._predict(unique_contexts)[1]
        log_z = np.empty(len(unique_contexts))
        ones = np.ones(len(self.targets), predictions.dtype)
        for start in range(0, len(unique_contexts), NORMALIZATION_BATCH_SIZE):
            scores = (
                predictions[start : start + NORMALIZATION_BATCH_SIZE] @ self.targets.T
            )
            max_scores = scores.max(axis=1)
            scores -= max_scores[:, None]
            log_z[start : start + NORMALIZATION_BATCH_SIZE] = (
                np.log(np.exp(scores, out=scores) @ ones) + max_scores
            )
        scores = np.zeros(len(symbols))
        for prediction, target in zip(predictions.T.copy(), self.targets.T.copy()):
            scores += prediction.take(context_ids) * target.take(symbols)
        return scores - log_z[context_ids]

    def contrast_gradient(
        self,
        contexts: np.ndarray,
        symbols: np.ndarray,
        noise: np.ndarray,
        log_noise_rates: np.ndarray,
    ) -> np.ndarray:
        """Return the gradient of the summed NCE loss. Each row of ``symbols`` shares the matching row of ``noise``.

        ``log_noise_rates`` is the log of each symbol's expected count in a row of noise samples.
        """
        inputs, predictions = self._predict(contexts)
        grouped = predictions.reshape(*symbols.shape, -1)
        true_targets = self.targets.take(symbols, axis=0)
        noise_targets = self.targets.take(noise, axis=0)
        d_true = (
            _sigmoid(
                np.einsum("gnd,gnd->gn", grouped, true_targets)
                - log_noise_rates[symbols]
            )[..., None]
            - 1
        )
        d_noise = _sigmoid(grouped @ noise_targets.mT - log_noise_rates[noise][:, None])
        d_predictions = (d_true * true_targets + d_noise @ noise_targets).reshape(
            predictions.shape
        )[:, :-1]

        gradient = type(self)(np.zeros_like(self.weights), *self.sizes)
        _scatter_add_rows(gradient.targets, symbols, d_true * grouped)
        _scatter_add_rows(gradient.targets, noise, d_noise.mT @ grouped)
        _scatter_add_rows(gradient.contexts, contexts, d_predictions @ self.positions.T)
        gradient.positions[:] = inputs.T @ d_predictions
        return gradient.weights

    def _predict(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each context's concatenated embeddings and its prediction vector, with a trailing 1 for the bias."""
        inputs = self.contexts.take(contexts, axis=0).reshape(-1, len(self.positions))
        predictions = np.ones((len(inputs), self.targets.shape[1]), inputs.dtype)
        np.matmul(inputs, self.positions, out=predictions[:, :-1])
        return inputs, predictions


class ContrastiveTrainer:
    """Train a copy of a model with Adagrad, sampling noise symbols from ``noise_probs``."""

    def __init__(
        self,
        model: LogBilinear,
        noise_probs: np.ndarray,
        n_noise: int,
        batch_size: int,
        lr: float,
        seed,
    ):
        self.model = model.with_weights(model.weights)
        self.n_examples = 0
        self.shares = noise_probs
        self.n_noise = n_noise
        self.batch_size = batch_size
        self.rate = lr
        self.log_noise_rates = np.log(n_noise * noise_probs).astype(np.float32)
        self.squares = np.ones_like(self.model.weights)
        self.rng = np.random.default_rng(seed)

    def learn(self, contexts: np.ndarray, symbols: np.ndarray) -> None:
        """Train for one epoch over the examples in random order. A few are repeated to pad the last group."""
        n_groups = -(-len(symbols) // NOISE_GROUP_SIZE)
        order = np.resize(
            self.rng.permutation(len(symbols)), (n_groups, NOISE_GROUP_SIZE)
        )
        noise = self.rng.choice(
            len(self.shares), (n_groups, self.n_noise), p=self.shares
        ).astype(symbols.dtype)
        n_batches = -(-len(symbols) // max(self.batch_size, NOISE_GROUP_SIZE))
        for rows, draws in zip(
            np.array_split(order, n_batches), np.array_split(noise, n_batches)
        ):
            grad = self.model.contrast_gradient(
                contexts.take(rows, axis=0), symbols[rows], draws, self.log_noise_rates
            )
            self.squares += grad * grad
            self.model.weights -= self.rate * grad / np.sqrt(self.squares)
        self.n_examples += len(symbols)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _scatter_add_rows(table: np.ndarray, indices: np.ndarray, rows: np.ndarray) -> None:
    """Add ``rows`` to ``table`` at ``indices`` in place. Equivalent to ``np.add.at``, but several times faster."""
    order = np.argsort(indices, axis=None, kind="stable")
    indices = indices.ravel()[order]
    starts = run_starts(indices)
    table[indices[starts]] += np.add.reduceat(
        rows.reshape(len(indices), -1).take(order, axis=0), starts
    )
