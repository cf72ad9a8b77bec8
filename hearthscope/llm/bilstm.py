"""A small bidirectional LSTM in NumPy for binary sequence labelling.

A batch of sequences is passed as one concatenated matrix plus their lengths. Timestep t processes item t of every
sequence that is long enough, in both directions at once, so no padding or truncation is needed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from hearthscope.llm.arrays import lengths_to_offsets

Example = tuple[np.ndarray, np.ndarray]


class _StepCache(NamedTuple):
    """Forward-pass values for one timestep. Axis 0 is the direction and axis 1 is the sequence."""

    items: np.ndarray
    inputs: np.ndarray
    gates: np.ndarray
    proposal: np.ndarray
    earlier_cell: np.ndarray
    squashed_cell: np.ndarray
    state: np.ndarray


class BiLstm:
    """A dense embedding layer followed by forward and backward LSTMs. All three contribute to each item's logit."""

    def __init__(
        self, n_features: int, width: int = 32, n_units: int = 16, seed: int = 0
    ) -> None:
        rng = np.random.default_rng(seed)
        self.n_units = n_units
        self.weights = {
            "embed": rng.normal(0, 0.1, (n_features, width)),
            "embed_bias": np.full(width, 0.1),
            "gates": rng.normal(
                0, (width + n_units) ** -0.5, (2, width + n_units, 4 * n_units)
            ),
            # Order: input, forget and output gates, then the cell candidate. A forget bias of 1 initially retains state.
            "gate_bias": np.tile(np.repeat([0.0, 1.0, 0.0, 0.0], n_units), (2, 1, 1)),
            "from_state": rng.normal(0, 0.1, (2, n_units, 1)),
            "from_item": rng.normal(0, 0.1, width),
            "bias": np.zeros(1),
        }
        self.weights = {
            name: values.astype(np.float32) for name, values in self.weights.items()
        }

    def embed(self, features: np.ndarray) -> np.ndarray:
        return np.maximum(
            features @ self.weights["embed"] + self.weights["embed_bias"], 0
        )

    def logits(self, embedded: np.ndarray, lengths: Sequence[int]) -> np.ndarray:
        """Return the positive-class logit for each embedded item, conditioned on its full sequence."""
        return self._read_out(embedded, self._steps(embedded, lengths))

    def gradients(
        self, features: np.ndarray, lengths: Sequence[int], labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute gradients of the mean cross-entropy loss using backpropagation through time."""
        weights = self.weights
        width = len(self.weights["from_item"])
        embedded = self.embed(features)
        steps = list(self._steps(embedded, lengths))
        d_logits = (_sigmoid(self._read_out(embedded, steps)) - labels) / len(labels)
        grads = {name: np.zeros_like(values) for name, values in weights.items()}
        d_embedded = np.outer(d_logits, weights["from_item"])
        d_hidden_next, d_cell_next = np.zeros(
            (2, 2, len(lengths), self.n_units), embedded.dtype
        )
        for step in reversed(steps):
            n_active = step.items.shape[1]
            d_out = d_logits[step.items][..., None]
            input_gate, forget_gate, output_gate = self._each_gate(step.gates)
            d_hidden = d_hidden_next[:, :n_active] + d_out * weights["from_state"].mT
            d_cell = d_cell_next[:, :n_active] + d_hidden * output_gate * (
                1 - step.squashed_cell**2
            )
            d_gates = np.concatenate(
                [
                    d_cell * step.proposal,
                    d_cell * step.earlier_cell,
                    d_hidden * step.squashed_cell,
                ],
                2,
            )
            d_preactivations = np.concatenate(
                [
                    d_gates * step.gates * (1 - step.gates),
                    d_cell * input_gate * (1 - step.proposal**2),
                ],
                2,
            )
            d_inputs = d_preactivations @ weights["gates"].mT
            grads["from_state"] += step.state.mT @ d_out
            grads["gates"] += step.inputs.mT @ d_preactivations
            grads["gate_bias"] += d_preactivations.sum(axis=1, keepdims=True)
            for direction in (0, 1):
                d_embedded[step.items[direction]] += d_inputs[direction, :, :width]
            d_hidden_next[:, :n_active], d_cell_next[:, :n_active] = (
                d_inputs[..., width:],
                d_cell * forget_gate,
            )
        d_embedded *= embedded > 0
        return grads | {
            "embed": features.T @ d_embedded,
            "embed_bias": d_embedded.sum(axis=0),
            "from_item": d_logits @ embedded,
            "bias": d_logits.sum(keepdims=True),
        }

    def fit(
        self,
        examples: Sequence[Example],
        epochs: int,
        batch_size: int = 32,
        learning_rate: float = 0.02,
        seed: int = 0,
    ) -> None:
        """Train on (features, labels) pairs of full sequences using AdamW, with linear learning rate decay to zero."""
        rng = np.random.default_rng(seed)
        order = np.concatenate([rng.permutation(len(examples)) for _ in range(epochs)])
        exp_avg = dict.fromkeys(self.weights, 0.0)
        exp_avg_sq = dict.fromkeys(self.weights, 0.0)
        for n_updates, start in enumerate(range(0, len(order), batch_size), 1):
            features, labels = zip(
                *(examples[i] for i in order[start : start + batch_size])
            )
            grads = self.gradients(
                np.vstack(features, dtype=np.float32),
                list(map(len, labels)),
                np.hstack(labels),
            )
            for name, grad in grads.items():
                exp_avg[name] = 0.9 * exp_avg[name] + 0.1 * grad
                exp_avg_sq[name] = 0.99 * exp_avg_sq[name] + 0.01 * grad**2
                update = (
                    exp_avg[name]
                    / (1 - 0.9**n_updates)
                    / (np.sqrt(exp_avg_sq[name] / (1 - 0.99**n_updates)) + 1e-5)
                )
                self.weights[name] -= (
                    learning_rate
                    * (1 - start / len(order))
                    * (update + 0.1 * self.weights[name])
                )

    def _each_gate(self, gates: np.ndarray) -> list[np.ndarray]:
        return [
            gates[..., start : start + self.n_units]
            for start in range(0, 3 * self.n_units, self.n_units)
        ]

    def _steps(
        self, embedded: np.ndarray, lengths: Sequence[int]
    ) -> Iterator[_StepCache]:
        offsets = lengths_to_offsets(lengths)
        longest_first = np.argsort(-np.diff(offsets), kind="stable")
        item_indices = np.stack([offsets[:-1], offsets[1:] - 1])[:, longest_first]
        hidden = cell = np.zeros((2, len(lengths), self.n_units), embedded.dtype)
        for n_active in len(lengths) - np.cumsum(np.bincount(np.diff(offsets)))[:-1]:
            item_indices = item_indices[:, :n_active]
            prev_cell = cell[:, :n_active]
            inputs = np.concatenate([embedded[item_indices], hidden[:, :n_active]], 2)
            preactivations = inputs @ self.weights["gates"] + self.weights["gate_bias"]
            gates = _sigmoid(preactivations[..., : -self.n_units])
            candidate = np.tanh(preactivations[..., -self.n_units :])
            input_gate, forget_gate, output_gate = self._each_gate(gates)
            cell = forget_gate * prev_cell + input_gate * candidate
            tanh_cell = np.tanh(cell)
            hidden = output_gate * tanh_cell
            yield _StepCache(
                item_indices, inputs, gates, candidate, prev_cell, tanh_cell, hidden
            )
            item_indices = item_indices + [[1], [-1]]

    def _read_out(
        self, embedded: np.ndarray, steps: Iterator[_StepCache] | list[_StepCache]
    ) -> np.ndarray:
        direction_logits = np.zeros((2, len(embedded)), embedded.dtype)
        for step in steps:
            direction_logits[[[0], [1]], step.items] = (
                step.state @ self.weights["from_state"]
            )[..., 0]
        return (
            direction_logits.sum(axis=0)
            + embedded @ self.weights["from_item"]
            + self.weights["bias"]
        )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
