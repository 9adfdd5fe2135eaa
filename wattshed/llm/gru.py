"""A GRU language model with a class-factored softmax that processes one window of tokens at a time.

A symbol's probability is P(class) * P(symbol | class). Classes are contiguous symbol ranges, narrower for frequent
symbols, so each token needs only a few dozen logits rather than one per vocabulary entry.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np

# End-of-text symbol, also used as the first input of the next text.
END = 0
MAX_GRADIENT_NORM = 1.0
WINDOW_TOKENS = 8192


class GRUNetwork:
    """A GRU whose parameters are views of one flat weight vector.

    The first axis of ``inputs`` and ``recurrent`` is (update, reset, candidate). ``outputs`` has one row per class,
    followed by one per symbol; its last column is the bias.
    """

    def __init__(
        self, class_bounds: np.ndarray, hidden: int, weights: np.ndarray | None = None
    ):
        self.class_bounds = class_bounds
        self.hidden = hidden
        self.classes = len(class_bounds) - 1
        vocab_size = int(class_bounds[-1])
        shapes = [
            (3, vocab_size, hidden),
            (3, hidden, hidden),
            (self.classes + vocab_size, hidden + 1),
        ]
        end_offsets = np.cumsum([math.prod(shape) for shape in shapes])
        self.weights = (
            np.zeros(end_offsets[-1], dtype=np.float32) if weights is None else weights
        )
        parts = np.split(self.weights, end_offsets[:-1])
        self.inputs, self.recurrent, self.outputs = (
            part.reshape(shape) for part, shape in zip(parts, shapes)
        )

    @classmethod
    def untrained(
        cls, counts: np.ndarray, hidden: int, classes: int, seed: int
    ) -> GRUNetwork:
        """Initialize a network that predicts the unigram distribution. Classes have equal sums of sqrt(count)."""
        cumulative_mass = np.sqrt(counts).cumsum()
        split_indices = (
            np.searchsorted(
                cumulative_mass, cumulative_mass[-1] * np.arange(1, classes) / classes
            )
            + 1
        )
        network = cls(np.unique([0, *split_indices, len(counts)]), hidden)
        rng = np.random.default_rng(seed)
        network.inputs[:] = rng.normal(0, 0.1, network.inputs.shape)
        # Bias the update gates towards zero so the hidden state is retained from the first step.
        network.inputs[0] -= 1.5
        network.recurrent[:] = rng.normal(
            0, 0.5 / math.sqrt(hidden), network.recurrent.shape
        )
        network.outputs[:, -1] = np.log(
            np.concatenate([np.add.reduceat(counts, network.class_bounds[:-1]), counts])
        )
        return network

    def log_likelihoods(
        self, symbols: np.ndarray, offsets: np.ndarray, window: int = WINDOW_TOKENS
    ) -> np.ndarray:
        """Return the natural log probability of each text. Texts are delimited by ``offsets`` and end with ``END``.

        Texts are processed as one batch, longest first, in windows of about ``window`` tokens. The hidden state is
        carried across windows, so each token is conditioned on all preceding tokens in its text.
        """
        order = np.argsort(-np.diff(offsets), kind="stable")
        starts = offsets[order]
        lengths = np.diff(offsets)[order]
        totals = np.zeros(len(order))
        state = np.zeros((len(order), self.hidden), dtype=self.weights.dtype)
        window_start = 0
        while n_active := np.count_nonzero(lengths > window_start):
            steps = np.arange(
                window_start, min(window_start + max(window // n_active, 1), lengths[0])
            )
            step_indices, text_indices = np.nonzero(steps[:, None] < lengths[:n_active])
            positions = starts[text_indices] + steps[step_indices]
            gate_inputs = self.inputs.take(symbols[positions - 1], axis=1)
            states = np.empty(gate_inputs.shape[1:], dtype=state.dtype)
            for start, end in pairwise(
                [0, *np.bincount(step_indices).cumsum().tolist()]
            ):
                states[start:end] = state = self._step(
                    gate_inputs[:, start:end], state[: end - start]
                )[0]
            totals[order[:n_active]] += np.bincount(
                text_indices, self._predict(states, symbols[positions])[0]
            )
            window_start += len(steps)
        return totals

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Backpropagate through one (steps, batch size) window. Return the mean loss, its gradient and final state."""
        gradient = GRUNetwork(
            self.class_bounds, self.hidden, np.zeros_like(self.weights)
        )
        gate_inputs = self.inputs.take(inputs, axis=1)
        states = np.empty(gate_inputs.shape[1:], dtype=state.dtype)
        cache = []
        for step, symbols in enumerate(inputs):
            prev_state = state.copy()
            prev_state[symbols == END] = 0
            state, *activations = self._step(gate_inputs[:, step], prev_state)
            states[step] = state
            cache.append((prev_state, *activations))

        log_probabilities, d_states = self._predict(
            states.reshape(-1, self.hidden), targets.ravel(), gradient
        )
        d_states = d_states.reshape(states.shape)
        d_gate_inputs = np.empty_like(gate_inputs)
        transposed = np.ascontiguousarray(self.recurrent.transpose(0, 2, 1))
        d_state = np.zeros_like(state)
        for step, (prev_state, update, reset, hidden_proj, candidate) in reversed(
            list(enumerate(cache))
        ):
            d_state += d_states[step]
            d_candidate = d_state * update
            d_state -= d_candidate
            d_gate_inputs[2, step] = d_preactivation = d_candidate * (
                1 - candidate * candidate
            )
            d_hidden_proj = d_preactivation * reset
            d_gate_inputs[0, step] = d_state * update * (candidate - prev_state)
            d_gate_inputs[1, step] = d_hidden_proj * hidden_proj * (1 - reset)
            for gate, d_gate in enumerate(
                (d_gate_inputs[0, step], d_gate_inputs[1, step], d_hidden_proj)
            ):
                gradient.recurrent[gate] += prev_state.T @ d_gate
                d_state += d_gate @ transposed[gate]
            d_state[inputs[step] == END] = 0

        flat_indices = (
            inputs.reshape(-1, 1).astype(np.int64) * self.hidden
            + np.arange(self.hidden)
        ).ravel()
        for d_embedding, d_gate_input in zip(gradient.inputs, d_gate_inputs):
            np.add.at(d_embedding.reshape(-1), flat_indices, d_gate_input.reshape(-1))
        gradient.weights /= inputs.size
        return -log_probabilities.mean(), gradient.weights, state

    def _step(
        self, gate_inputs: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the next state, update gate, reset gate, hidden projection (before reset) and candidate state."""
        projections = state @ self.recurrent
        gates = projections[:2]
        gates += gate_inputs[:2]
        gates *= 0.5
        np.tanh(gates, out=gates)
        gates *= 0.5
        gates += 0.5
        update = projections[0]
        reset = projections[1]
        hidden_proj = projections[2]
        candidate = np.tanh(gate_inputs[2] + reset * hidden_proj)
        return (
            state + update * (candidate - state),
            update,
            reset,
            hidden_proj,
            candidate,
        )

    def _predict(
        self,
        states: np.ndarray,
        targets: np.ndarray,
        gradient: GRUNetwork | None = None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return target log probabilities. Given ``gradient``, also fill its outputs and return the state gradients."""
        order = np.argsort(targets, kind="stable")
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        features = np.ones((len(order), self.hidden + 1), dtype=states.dtype)
        features[:, :-1] = states.take(order, axis=0)
        log_probabilities = np.zeros(len(order))
        d_states = np.zeros_like(states) if gradient else None
        for output_slice, token_slice, labels in self._softmaxes(targets[order]):
            scores = self.outputs[output_slice] @ features[token_slice].T
            scores -= scores.max(axis=0)
            target_indices = labels * len(labels) + np.arange(len(labels))
            target_logits = scores.take(target_indices)
            normalizers = np.exp(scores, out=scores).sum(axis=0)
            log_probabilities[token_slice] += target_logits - np.log(normalizers)
            if gradient:
                scores *= 1 / normalizers
                scores.reshape(-1)[target_indices] -= 1
                gradient.outputs[output_slice] = scores @ features[token_slice]
                d_states[token_slice] += scores.T @ self.outputs[output_slice, :-1]
        return log_probabilities[inverse_order], (
            d_states.take(inverse_order, axis=0) if gradient else None
        )

    def _softmaxes(
        self, sorted_targets: np.ndarray
    ) -> Iterator[tuple[slice, slice, np.ndarray]]:
        """Yield (output slice, token slice, labels) for the class softmax, then for each within-class softmax."""
        class_offsets = np.searchsorted(sorted_targets, self.class_bounds)
        yield slice(self.classes), slice(None), np.repeat(
            np.arange(self.classes), np.diff(class_offsets)
        )
        for (low, high), (start, end) in zip(
            pairwise(self.class_bounds), pairwise(class_offsets)
        ):
            if high - low > 1 and end > start:
                output_slice = slice(self.classes + low, self.classes + high)
                yield output_slice, slice(start, end), sorted_targets[start:end] - low


class Trainer:
    """Truncated backpropagation through time with RMSProp. Updates the network's weights in place."""

    DECAY = 0.98
    # Batch size at which the full learning rate applies; smaller batches are noisier and use a lower rate.
    FULL_LANES = 256

    def __init__(self, network: GRUNetwork, learning_rate: float, truncation: int):
        self.network = network
        self.learning_rate = learning_rate
        self.truncation = truncation
        self._mean_square = np.zeros_like(network.weights)
        self._updates = 0

    def learn(self, symbols: np.ndarray, updates: int) -> None:
        """Train for one pass over concatenated texts, with the batch size chosen to give ``updates`` optimizer steps.

        The hidden state is carried across windows of ``truncation`` steps, but the gradient is not.
        """
        batch_size = math.ceil(len(symbols) / (updates * self.truncation))
        shape = (batch_size, math.ceil(len(symbols) / batch_size))
        inputs, targets = (
            np.resize(stream, shape).T.copy()
            for stream in (np.roll(symbols, 1), symbols)
        )
        state = np.zeros(
            (batch_size, self.network.hidden), dtype=self.network.weights.dtype
        )
        scaled_rate = self.learning_rate * min(batch_size / self.FULL_LANES, 1) ** 0.25
        for start in range(0, len(inputs), self.truncation):
            window = slice(start, start + self.truncation)
            _, gradient, state = self.network.gradient(
                inputs[window], targets[window], state
            )
            self._descend(gradient, scaled_rate)

    def _descend(self, gradient: np.ndarray, learning_rate: float) -> None:
        self._updates += 1
        gradient *= MAX_GRADIENT_NORM / max(
            float(np.linalg.norm(gradient)), MAX_GRADIENT_NORM
        )
        self._mean_square *= self.DECAY
        self._mean_square += np.square(gradient) + 1e-8
        gradient *= learning_rate * math.sqrt(
            (1 - self.DECAY**self._updates) / (1 - self.DECAY)
        )
        self.network.weights -= gradient / np.sqrt(self._mean_square)
