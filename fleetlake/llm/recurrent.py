"""A bidirectional LSTM for sequence labelling, over variable-length sequences concatenated into one array."""

from typing import NamedTuple

import numpy as np

from fleetlake.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from fleetlake.llm.learning import sigmoid


class _ForwardCache(NamedTuple):
    """Forward pass results. Arrays other than ``logits`` and ``embedded`` are indexed by direction, then packed position."""

    logits: np.ndarray
    embedded: np.ndarray
    order: np.ndarray
    steps: list[slice]
    gates: np.ndarray
    cells: np.ndarray
    states: np.ndarray


class BiLstm:
    """A dense embedding layer, an LSTM per direction, and a linear output over both hidden states and the embedding."""

    def __init__(
        self,
        inputs: int,
        embedding_dim: int,
        hidden_dim: int,
        random: np.random.Generator,
        dtype=np.float32,
    ):
        def init_weights(fan_in: int, *shape: int) -> np.ndarray:
            return (random.standard_normal(shape) / np.sqrt(fan_in)).astype(dtype)

        self.hidden = hidden_dim
        self.weights = {
            "embed": init_weights(inputs, inputs, embedding_dim),
            "embed_bias": np.zeros(embedding_dim, dtype),
            "read": init_weights(embedding_dim, 2, embedding_dim, 4 * hidden_dim),
            "recur": init_weights(4 * hidden_dim, 2, hidden_dim, 4 * hidden_dim),
            "gate_bias": np.zeros((2, 1, 4 * hidden_dim), dtype),
            "from_state": init_weights(hidden_dim, 2, hidden_dim, 1),
            "from_embedding": init_weights(embedding_dim, embedding_dim),
            "bias": np.zeros(1, dtype),
        }
        self._gates(self.weights["gate_bias"])[1][:] = 1

    def logits(self, inputs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return self._forward(inputs, lengths).logits

    def gradients(
        self, inputs: np.ndarray, lengths: np.ndarray, targets: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradients of the mean cross-entropy using backpropagation through time."""
        weights, (logits, embedded, order, steps, gates, cells, states) = (
            self.weights,
            self._forward(inputs, lengths),
        )
        d_logits = ((sigmoid(logits) - targets) / len(targets)).astype(logits.dtype)
        d_states = d_logits[order][:, :, None] * weights["from_state"].mT
        d_cells = np.zeros_like(cells)
        d_gates = np.zeros_like(gates)
        prev_states = np.zeros_like(states)
        tanh_cells = np.tanh(cells)
        gate_derivatives = gates * (1 - gates)
        self._gates(gate_derivatives)[3][:] = 1 - self._gates(gates)[3] ** 2
        for t, step in reversed(list(enumerate(steps))):
            input_gate, forget_gate, output_gate, candidate = self._gates(
                gates[:, step]
            )
            d_input, d_forget, d_output, d_candidate = self._gates(d_gates[:, step])
            d_cell = d_cells[:, step] + d_states[:, step] * output_gate * (
                1 - tanh_cells[:, step] ** 2
            )
            d_input[:], d_output[:], d_candidate[:] = (
                d_cell * candidate,
                d_states[:, step] * tanh_cells[:, step],
                d_cell * input_gate,
            )
            prev_step = slice(
                steps[t - 1].start, steps[t - 1].start + step.stop - step.start
            )
            if t:
                d_forget[:], d_cells[:, prev_step] = (
                    d_cell * cells[:, prev_step],
                    d_cell * forget_gate,
                )
            d_gates[:, step] *= gate_derivatives[:, step]
            if t:
                prev_states[:, step] = states[:, prev_step]
                d_states[:, prev_step] += d_gates[:, step] @ weights["recur"].mT

        d_embedded = np.outer(d_logits, weights["from_embedding"])
        for indices, direction_grad in zip(
            order, d_gates @ weights["read"].mT, strict=True
        ):
            d_embedded[indices] += direction_grad
        d_embedded *= 1 - embedded**2
        return {
            "embed": inputs.T @ d_embedded,
            "embed_bias": d_embedded.sum(axis=0),
            "read": embedded[order].mT @ d_gates,
            "recur": prev_states.mT @ d_gates,
            "gate_bias": d_gates.sum(axis=1, keepdims=True),
            "from_state": states.mT @ d_logits[order][:, :, None],
            "from_embedding": d_logits @ embedded,
            "bias": d_logits.sum(keepdims=True),
        }

    def _gates(self, values: np.ndarray) -> list[np.ndarray]:
        """Return views of the input, forget and output gates and the candidate cell state."""
        return [
            values[:, :, start : start + self.hidden]
            for start in range(0, 4 * self.hidden, self.hidden)
        ]

    def _forward(self, inputs: np.ndarray, lengths: np.ndarray) -> _ForwardCache:
        weights, (order, steps) = self.weights, _build_packed_order(lengths)
        embedded = np.tanh(inputs @ weights["embed"] + weights["embed_bias"])
        gates = embedded[order] @ weights["read"] + weights["gate_bias"]
        cells, states = np.zeros((2, 2, len(inputs), self.hidden), embedded.dtype)
        cell = state = np.zeros((2, len(lengths), self.hidden), embedded.dtype)
        for step in steps:
            step_gates = gates[:, step]
            batch_size = step.stop - step.start
            step_gates += state[:, :batch_size] @ weights["recur"]
            step_gates[:, :, : -self.hidden] = sigmoid(step_gates[:, :, : -self.hidden])
            input_gate, forget_gate, output_gate, candidate = self._gates(step_gates)
            np.tanh(candidate, out=candidate)
            cells[:, step] = cell = (
                forget_gate * cell[:, :batch_size] + input_gate * candidate
            )
            states[:, step] = state = output_gate * np.tanh(cell)
        logits = embedded @ weights["from_embedding"] + weights["bias"]
        for indices, direction_logits in zip(
            order, states @ weights["from_state"], strict=True
        ):
            logits[indices] += direction_logits[:, 0]
        return _ForwardCache(logits, embedded, order, steps, gates, cells, states)


def _build_packed_order(lengths: np.ndarray) -> tuple[np.ndarray, list[slice]]:
    """Return each direction's element indices and a slice per time step, packed longest first to avoid padding."""
    longest_first = np.argsort(-lengths, kind="stable")
    offsets = lengths_to_offsets(lengths)
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    time_steps = lengths_to_segment_ids(batch_sizes)
    sequence_ids = longest_first[concat_ranges(np.zeros_like(batch_sizes), batch_sizes)]
    step_offsets = lengths_to_offsets(batch_sizes).tolist()
    order = np.stack(
        [offsets[sequence_ids] + time_steps, offsets[sequence_ids + 1] - 1 - time_steps]
    )
    return order, list(map(slice, step_offsets, step_offsets[1:]))
