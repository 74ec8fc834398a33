"""BiLSTM-CRF sequence tagger (Huang, Xu and Yu 2015) for short windows of symbols.

Windows are batched along the last axis, so each time step is vectorized over all windows and both directions.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np


class Tagger(NamedTuple):
    """BiLSTM-CRF model weights.

    ``gates`` maps the previous hidden state, an embedding and a bias term to the input, forget and output gates and
    the cell candidate.
    """

    embedding: np.ndarray  # (embedding size, symbols)
    gates: np.ndarray  # (2, 4 * state size, state size + embedding size + 1)
    emission: np.ndarray  # (2, tags, state size)
    transitions: np.ndarray  # (tag, next tag)

    @classmethod
    def untrained(
        cls,
        n_symbols: int,
        n_tags: int,
        state_size: int,
        embedding_size: int,
        seed: int,
    ) -> "Tagger":
        rng = np.random.default_rng(seed)
        n_inputs = state_size + embedding_size + 1
        gates = rng.normal(0, 0.6 * n_inputs**-0.5, (2, 4 * state_size, n_inputs))
        # Vary the forget gate biases so cells start with different time scales, which is needed to count digits.
        gates[:, state_size : 2 * state_size, -1] = np.linspace(0, 1.5, state_size)
        embedding = rng.normal(size=(embedding_size, n_symbols))
        emission = rng.normal(0, 0.2, (2, n_tags, state_size))
        return cls(
            *(
                param.astype(np.float32)
                for param in (embedding, gates, emission, np.zeros((n_tags, n_tags)))
            )
        )

    def trained(
        self,
        batches: Iterable[tuple[np.ndarray, np.ndarray]],
        learning_rates: Iterable[float],
    ) -> "Tagger":
        """Return a copy trained with one Adam step per (symbols, tags) batch, at the given learning rates."""
        model = type(self)(*(param.copy() for param in self))
        first_moments, second_moments = (
            [np.zeros_like(param) for param in self] for _ in range(2)
        )
        for step, (lr, batch) in enumerate(zip(learning_rates, batches), 1):
            gradients = model.loss_and_gradients(*batch)[1]
            clip_scale = 1 / max(
                1.0, sum(float(np.vdot(grad, grad)) for grad in gradients) ** 0.5
            )
            for param, gradient, first_moment, second_moment in zip(
                model, gradients, first_moments, second_moments
            ):
                first_moment += 0.1 * (clip_scale * gradient - first_moment)
                second_moment += 0.01 * ((clip_scale * gradient) ** 2 - second_moment)
                param -= (
                    lr
                    * first_moment
                    / (1 - 0.9**step)
                    / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
                )
        return model

    def best_tags(self, symbols: np.ndarray) -> np.ndarray:
        """Return the most likely tag sequence for each window using Viterbi decoding.

        Decoding is skipped when tag 0 leads at every position by a margin that two transitions cannot offset, since
        the best sequence is then all zeros.
        """
        scores = self.scores(symbols, (step[-1] for step in self._steps(symbols)))
        margin = (scores[:, 0] - scores[:, 1:].max(axis=1)).min(axis=0)
        needs_decoding = margin <= 2 * (self.transitions.max() - self.transitions[0, 0])
        path_scores = scores.compress(needs_decoding, axis=2)
        for t in range(1, len(path_scores)):
            path_scores[t] += (
                path_scores[t - 1][:, None] + self.transitions[:, :, None]
            ).max(axis=0)
        path = [path_scores[-1].argmax(axis=0)]
        for t in reversed(range(len(path_scores) - 1)):
            path.append(
                (path_scores[t] + self.transitions.take(path[-1], axis=1)).argmax(
                    axis=0
                )
            )
        tags = np.zeros(symbols.shape, np.uint8)
        tags[::-1, needs_decoding] = path
        return tags

    def scores(self, symbols: np.ndarray, states: Iterable[np.ndarray]) -> np.ndarray:
        """Compute emission scores per position and tag from the hidden states of both directions, in step order."""
        scores = np.zeros(
            (len(symbols), len(self.transitions), symbols.shape[1]), self.emission.dtype
        )
        for t, state in enumerate(states):
            forward_scores, backward_scores = self.emission @ state
            scores[t] += forward_scores
            scores[-1 - t] += backward_scores
        return scores

    def loss_and_gradients(
        self, symbols: np.ndarray, tags: np.ndarray
    ) -> tuple[float, list[np.ndarray]]:
        """Return the mean negative log-likelihood per window and its gradients, via backpropagation through time."""
        inputs, gates, prev_cells, cell_tanh, states = map(
            np.stack, zip(*self._steps(symbols))
        )
        loss, d_scores, d_transitions = self._field_loss(
            self.scores(symbols, states), tags
        )
        d_scores = np.stack([d_scores, d_scores[::-1]], axis=1)
        d_states = self.emission.mT @ d_scores

        size = states.shape[2]
        input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=2)
        derivatives = np.concatenate(
            [
                2 * gates[:, :, : 3 * size] * (1 - gates[:, :, : 3 * size]),
                1 - candidate**2,
            ],
            axis=2,
        )
        d_gates = derivatives * np.concatenate(
            [candidate, prev_cells, cell_tanh, input_gate], axis=2
        )
        d_state_d_cell = output_gate * (1 - cell_tanh**2)
        d_inputs = np.empty_like(inputs)
        d_state = 0
        d_cell = 0
        for t in reversed(range(len(symbols))):
            d_state = d_state + d_states[t]
            d_cell = d_cell + d_state * d_state_d_cell[t]
            d_gates[t] *= np.concatenate([d_cell, d_cell, d_state, d_cell], axis=1)
            d_inputs[t] = self.gates.mT @ d_gates[t]
            d_state = d_inputs[t, :, :size]
            d_cell = d_cell * forget_gate[t]

        d_embedded = d_inputs[:, 0, size:-1] + d_inputs[::-1, 1, size:-1]
        d_embedding = (
            d_embedded @ np.eye(self.embedding.shape[1], dtype=gates.dtype)[symbols]
        )
        grads = [
            grad.sum(axis=0)
            for grad in (
                d_embedding,
                d_gates @ inputs.mT,
                d_scores @ states.mT,
                d_transitions,
            )
        ]
        return loss / symbols.shape[1], [grad / symbols.shape[1] for grad in grads]

    def _steps(self, symbols: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (inputs, gates, previous cell, tanh(cell), hidden state) per time step. Direction 1 runs in reverse."""
        size = self.emission.shape[2]
        embedded = np.pad(self.embedding, [(0, 1), (0, 0)], constant_values=1).take(
            symbols, axis=1
        )
        state = cell = np.zeros((2, size, symbols.shape[1]), embedded.dtype)
        for t in range(len(symbols)):
            inputs = np.empty(
                (2, self.gates.shape[2], symbols.shape[1]), embedded.dtype
            )
            inputs[:, :size], inputs[0, size:], inputs[1, size:] = (
                state,
                embedded[:, t],
                embedded[:, -1 - t],
            )
            gates = self.gates @ inputs
            np.tanh(gates, out=gates)
            # Sigmoid is a scaled and shifted tanh, so one tanh call covers all three gates and the candidate.
            gates[:, : 3 * size] *= 0.5
            gates[:, : 3 * size] += 0.5
            prev_cell = cell
            cell = gates[:, size : 2 * size] * cell
            cell += gates[:, :size] * gates[:, 3 * size :]
            cell_tanh = np.tanh(cell)
            state = gates[:, 2 * size : 3 * size] * cell_tanh
            yield inputs, gates, prev_cell, cell_tanh, state

    def _field_loss(
        self, scores: np.ndarray, tags: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the CRF loss and its gradients with respect to the emission scores and per-step transitions.

        Each gradient is the expected counts from the forward-backward algorithm minus the observed counts.
        """
        max_scores = scores.max(axis=1, keepdims=True)
        exp_scores = np.exp(scores - max_scores, dtype=np.float64)
        exp_trans = np.exp(self.transitions, dtype=np.float64)
        forward = exp_scores.copy()
        backward = np.ones_like(exp_scores)
        normalizers = np.empty_like(exp_scores[:, 0])
        for t in range(len(scores)):
            if t:
                forward[t] *= exp_trans.T @ forward[t - 1]
            normalizers[t] = forward[t].sum(axis=0)
            forward[t] /= normalizers[t]
        exp_scores /= normalizers[:, None]
        for t in reversed(range(1, len(scores))):
            backward[t - 1] = exp_trans @ (exp_scores[t] * backward[t])

        one_hot = np.eye(len(exp_trans))[tags].mT
        observed_trans = one_hot[:-1] @ one_hot[1:].mT
        loss = (
            np.log(normalizers).sum()
            - (one_hot * (scores - max_scores)).sum()
            - (observed_trans * self.transitions).sum()
        )
        expected_trans = exp_trans * (forward[:-1] @ (exp_scores * backward)[1:].mT)
        d_scores = forward * backward - one_hot
        d_transitions = expected_trans - observed_trans
        return loss, d_scores.astype(scores.dtype), d_transitions.astype(scores.dtype)
