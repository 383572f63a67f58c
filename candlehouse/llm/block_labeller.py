"""A bidirectional LSTM that labels each block using the rest of the page as context."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from candlehouse.llm.arrays import sizes_to_offsets, segment_positions
from candlehouse.llm.block_features import PATH_SLOTS, SHAPES, WORD_SLOTS, BlockFeatures

_HIDDEN_SIZE = 24
_DIRECTIONS = ("forward", "backward")


class BlockLabeller:
    """Embeds each block, encodes the page in both directions, and scores blocks as main content."""

    def __init__(self, seed: int = 0) -> None:
        self._random = np.random.default_rng(seed)

        def init_normal(*shape: int, scale: float) -> np.ndarray:
            return self._random.normal(0, scale, shape).astype(np.float32)

        # Zero-initialize hashed feature weights so features unseen in training have no effect.
        self.weights = {
            "paths": np.zeros((PATH_SLOTS, _HIDDEN_SIZE), np.float32),
            "vectors": np.pad(
                init_normal(SHAPES, _HIDDEN_SIZE, scale=0.3), ((WORD_SLOTS, 0), (0, 0))
            ),
            "output": init_normal(3 * _HIDDEN_SIZE, scale=0.1),
        }
        for direction in _DIRECTIONS:
            self.weights[direction] = init_normal(
                2 * _HIDDEN_SIZE + 1, 4 * _HIDDEN_SIZE, scale=0.15
            )

    def scores(self, features: BlockFeatures) -> np.ndarray:
        """Return the log odds that each block is main content."""
        return self._read(features)[0] @ self.weights["output"]

    def gradients(
        self, features: BlockFeatures, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute gradients of the mean cross-entropy loss by backpropagation through time."""
        states, passes = self._read(features)
        d_logits = (_sigmoid(states @ self.weights["output"]) - labels) / len(labels)
        gradients = {"output": d_logits @ states}
        d_embeddings, *d_passes = np.hsplit(
            np.outer(d_logits, self.weights["output"]), 3
        )
        for direction, lstm_pass, d_states in zip(_DIRECTIONS, passes, d_passes):
            d_inputs, gradients[direction] = lstm_pass.backpropagate(d_states)
            d_embeddings += d_inputs

        d_preact = d_embeddings * (1 - states[:, :_HIDDEN_SIZE] ** 2)
        d_paths = np.zeros((len(features.path_sizes), _HIDDEN_SIZE), d_preact.dtype)
        np.add.at(d_paths, features.paths, d_preact)
        for path in np.flatnonzero(features.path_parents >= 0)[::-1]:
            d_paths[features.path_parents[path]] += d_paths[path]
        d_slots = np.zeros_like(self.weights["paths"])
        np.add.at(
            d_slots,
            features.path_slots,
            np.repeat(d_paths, features.path_sizes, axis=0),
        )
        return {**gradients, "paths": d_slots, "vectors": features.vectors.T @ d_preact}

    def fit(
        self, batches: Sequence[tuple[BlockFeatures, np.ndarray]], epochs: int
    ) -> None:
        """Train on (features, labels) batches using Adam with learning rate decay."""
        exp_avg = {
            name: np.zeros_like(weights) for name, weights in self.weights.items()
        }
        exp_avg_sq = {
            name: np.zeros_like(weights) for name, weights in self.weights.items()
        }
        seen_slots = np.unique(
            np.concatenate([features.path_slots for features, _ in batches])
        )
        order = np.concatenate(
            [self._random.permutation(len(batches)) for _ in range(epochs)]
        )
        for step, batch_idx in enumerate(order, start=1):
            lr = (
                0.02
                * (1 - step / len(order))
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            for name, gradient in self.gradients(*batches[batch_idx]).items():
                rows = seen_slots if name == "paths" else slice(None)
                exp_avg[name][rows] += 0.1 * (gradient[rows] - exp_avg[name][rows])
                exp_avg_sq[name][rows] += 0.01 * (
                    gradient[rows] ** 2 - exp_avg_sq[name][rows]
                )
                update = exp_avg[name][rows] / (np.sqrt(exp_avg_sq[name][rows]) + 1e-6)
                self.weights[name][rows] -= lr * (
                    update + 0.05 * self.weights[name][rows]
                )

    def _read(self, features: BlockFeatures) -> tuple[np.ndarray, list["_Pass"]]:
        """Return block embeddings concatenated with both hidden states, and the two LSTM passes."""
        slots = self.weights["paths"][features.path_slots]
        paths = np.add.reduceat(slots, sizes_to_offsets(features.path_sizes)[:-1])
        for path in np.flatnonzero(features.path_parents >= 0):
            paths[path] += paths[features.path_parents[path]]
        embeddings = np.tanh(
            paths[features.paths] + features.vectors @ self.weights["vectors"]
        )
        fwd_times = segment_positions(features.page_sizes)
        bwd_times = segment_positions(features.page_sizes[::-1])[::-1]
        passes = [
            _Pass(self.weights["forward"], embeddings, fwd_times, bwd_times),
            _Pass(self.weights["backward"], embeddings, bwd_times, fwd_times),
        ]
        return (
            np.hstack([embeddings, *(lstm_pass.states for lstm_pass in passes)]),
            passes,
        )


class _Pass:
    """A unidirectional LSTM pass over a batch of pages, given each block's time step.

    Blocks are sorted by time step, then by the number of blocks remaining in their page,
    descending. The pages active at each step are therefore a prefix of those at the previous step,
    so no padding or truncation is needed.
    """

    def __init__(
        self,
        weights: np.ndarray,
        embeddings: np.ndarray,
        times: np.ndarray,
        remaining: np.ndarray,
    ) -> None:
        self._weights = weights
        self._order = np.lexsort((-remaining, times))
        self._steps = [
            slice(*bounds) for bounds in pairwise(sizes_to_offsets(np.bincount(times)))
        ]
        # Each step's input is the block embedding, the previous hidden state and a 1 for the bias.
        zeros = np.zeros_like(embeddings)
        self._inputs = np.hstack([embeddings[self._order], zeros, zeros[:, :1] + 1])
        self._gates = np.tile(zeros, 4)
        self._remembered = zeros.copy()
        self._shown = zeros.copy()
        self.states = zeros.copy()

        state = cell = zeros
        for step in self._steps:
            self._inputs[step, _HIDDEN_SIZE:-1] = state[: step.stop - step.start]
            self._remembered[step] = cell[: step.stop - step.start]
            self._gates[step] = _sigmoid(self._inputs[step] @ weights)
            in_gate, forget_gate, out_gate, candidate = self._gates_at(step)
            cell = forget_gate * self._remembered[step] + in_gate * (2 * candidate - 1)
            self._shown[step] = np.tanh(cell)
            self.states[self._order[step]] = state = out_gate * self._shown[step]

    def backpropagate(self, d_states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedding and weight gradients, given the hidden state gradients."""
        d_preact = np.zeros_like(self._gates)
        d_embeddings = np.zeros_like(d_states)
        d_next_state = np.zeros_like(d_states)
        d_next_cell = np.zeros_like(d_states)
        for step in reversed(self._steps):
            active_pages = slice(step.stop - step.start)
            tanh_cell = self._shown[step]
            in_gate, forget_gate, out_gate, candidate = self._gates_at(step)
            d_state = d_states[self._order[step]] + d_next_state[active_pages]
            d_cell = d_state * out_gate * (1 - tanh_cell**2) + d_next_cell[active_pages]
            d_in_gate = d_cell * (2 * candidate - 1)
            d_forget_gate = d_cell * self._remembered[step]
            d_gates = np.hstack(
                [d_in_gate, d_forget_gate, d_state * tanh_cell, 2 * d_cell * in_gate]
            )
            d_preact[step] = d_gates * self._gates[step] * (1 - self._gates[step])
            d_inputs = d_preact[step] @ self._weights.T
            d_embeddings[self._order[step]] = d_inputs[:, :_HIDDEN_SIZE]
            d_next_state[active_pages], d_next_cell[active_pages] = (
                d_inputs[:, _HIDDEN_SIZE:-1],
                d_cell * forget_gate,
            )
        return d_embeddings, self._inputs.T @ d_preact

    def _gates_at(self, step: slice) -> np.ndarray:
        return self._gates[step].reshape(-1, 4, _HIDDEN_SIZE).swapaxes(0, 1)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
