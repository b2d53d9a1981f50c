"""A bidirectional GRU for byte-level sequence labelling, trained with backpropagation through time.

Sequences are batched as the columns of a symbol matrix, so each time step advances all of them. A column may be
padded with `PAD`, which leaves the hidden state unchanged and gets no label. A long sequence is split into windows,
one per column, each initialised with the hidden states a single pass over the full sequence would have there.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

PAD = 256
RESET, UPDATE, CANDIDATE = range(3)
# Maximum number of windows the network processes in one batch.
WINDOWS_PER_BATCH = 1024
# Hidden states are propagated through a long sequence in parallel lanes that start this many windows apart.
WINDOWS_PER_LANE = 16
# Hidden state differences within this tolerance are treated as rounding error.
STATE_TOLERANCE = 1e-6

# Maps window indices to a symbol matrix with one column per window.
Windows = Callable[[np.ndarray], np.ndarray]


class _Step(NamedTuple):
    before: np.ndarray
    recurrent: np.ndarray
    gates: np.ndarray
    state: np.ndarray


def _split_into_batches(indices: np.ndarray) -> list[np.ndarray]:
    return (
        np.array_split(indices, -(-len(indices) // WINDOWS_PER_BATCH))
        if len(indices)
        else []
    )


class _GruLayer:
    """A single GRU layer with an output projection from hidden state to label logits."""

    def __init__(self, hidden_size: int, n_labels: int, rng: np.random.Generator):
        self.inputs = rng.normal(0, 0.3, (3, PAD + 1, hidden_size)).astype(np.float32)
        self.inputs[UPDATE, PAD] = -1e4
        self.recurrent = rng.normal(
            0, 0.5 * hidden_size**-0.5, (3, hidden_size, hidden_size)
        ).astype(np.float32)
        self.outputs = rng.normal(
            0, hidden_size**-0.5, (n_labels, hidden_size)
        ).astype(np.float32)

    def run(
        self, symbols: np.ndarray, state: np.ndarray | None = None
    ) -> Iterator[_Step]:
        if state is None:
            state = np.zeros((symbols.shape[1], self.outputs.shape[1]), np.float32)
        for row in symbols:
            prev_state = state
            recurrent = state @ self.recurrent
            gates = self.inputs.take(row, axis=1, mode="clip")
            # (1 + tanh(x)) / 2 equals sigmoid(2x) and is much faster to compute.
            sigmoid_gates = gates[:CANDIDATE]
            candidate = gates[CANDIDATE]
            sigmoid_gates += recurrent[:CANDIDATE]
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates += 1
            sigmoid_gates *= 0.5
            candidate += gates[RESET] * recurrent[CANDIDATE]
            np.tanh(candidate, out=candidate)
            state = candidate - prev_state
            state *= gates[UPDATE]
            state += prev_state
            yield _Step(prev_state, recurrent[CANDIDATE], gates, state)

    def carry(self, get_windows: Windows, continues: np.ndarray) -> np.ndarray:
        """Return each window's initial hidden state. `continues` marks windows that continue the previous one.

        Lanes of windows run in parallel from a guessed state. When a lane reaches the next one, it overwrites that
        lane's states until its own state matches the stored one within `STATE_TOLERANCE`.
        """
        initial_states = np.zeros((len(continues), self.outputs.shape[1]), np.float32)
        unvisited = np.ones(len(continues), bool)
        has_next = np.roll(continues, -1)
        frontier = np.flatnonzero(
            has_next
            & (~continues | (np.arange(len(continues)) % WINDOWS_PER_LANE == 0))
        )
        while len(frontier):
            unvisited[frontier] = False
            last_steps = (
                deque(self.run(get_windows(batch), initial_states[batch]), maxlen=1)[0]
                for batch in _split_into_batches(frontier)
            )
            final_states = np.concatenate([step.state for step in last_steps])
            is_stale = unvisited[frontier + 1] | (
                np.abs(final_states - initial_states[frontier + 1]).max(axis=1)
                > STATE_TOLERANCE
            )
            initial_states[frontier + 1] = final_states
            frontier = frontier[is_stale & has_next[frontier + 1]] + 1
        return initial_states

    def gradients(
        self, symbols: np.ndarray, steps: list[_Step], d_logits: np.ndarray
    ) -> list[np.ndarray]:
        """Return the gradients of the (inputs, recurrent, outputs) weights, given the logit gradients at every step."""
        d_recurrent = np.zeros_like(self.recurrent)
        d_outputs = np.zeros_like(self.outputs)
        d_state = np.zeros_like(steps[0].state)
        d_gates = []
        for step, d_logit in zip(reversed(steps), d_logits[::-1]):
            reset, update, candidate = step.gates
            d_outputs += d_logit @ step.state
            d_state = d_state + d_logit.T @ self.outputs
            d_candidate = d_state * update * (1 - candidate**2)
            d_update = d_state * (candidate - step.before) * 2 * update * (1 - update)
            d_reset = d_candidate * step.recurrent * 2 * reset * (1 - reset)
            d_gates.append((d_reset, d_update, d_candidate))
            d_projection = np.stack([d_reset, d_update, d_candidate * reset])
            d_recurrent += step.before.T @ d_projection
            d_state = d_state * (1 - update) + (
                d_projection @ self.recurrent.transpose(0, 2, 1)
            ).sum(axis=0)

        d_gates_flat = (
            np.array(d_gates[::-1]).transpose(1, 0, 2, 3).reshape(3, symbols.size, -1)
        )
        unique_symbols, symbol_indices = np.unique(symbols.ravel(), return_inverse=True)
        d_inputs = np.zeros_like(self.inputs)
        for gate, unit in np.ndindex(3, d_gates_flat.shape[2]):
            d_inputs[gate, unique_symbols, unit] = np.bincount(
                symbol_indices, d_gates_flat[gate, :, unit]
            )
        return [d_inputs, d_recurrent, d_outputs]


class BidirectionalGru:
    """A GRU that labels each position in a sequence using both the preceding and the following bytes."""

    def __init__(self, hidden_size: int, n_labels: int, rng: np.random.Generator):
        self._forward = _GruLayer(hidden_size, n_labels, rng)
        self._backward = _GruLayer(hidden_size, n_labels, rng)
        self._bias = np.zeros((n_labels, 1), np.float32)

    @property
    def parameters(self) -> list[np.ndarray]:
        layers = (self._forward, self._backward)
        return [
            *(
                weights
                for layer in layers
                for weights in (layer.inputs, layer.recurrent, layer.outputs)
            ),
            self._bias,
        ]

    def _label(
        self, symbols: np.ndarray, forward: Iterator[_Step], backward: Iterator[_Step]
    ) -> np.ndarray:
        logits = np.stack([self._forward.outputs @ step.state.T for step in forward])
        for logit, step in zip(logits[::-1], backward):
            logit += self._backward.outputs @ step.state.T + self._bias
            logit -= logit.max(axis=0)
        probs = np.exp(logits, out=logits)
        probs *= ((symbols != PAD) / probs.sum(axis=1))[:, None]
        return probs

    def probabilities(self, symbols: np.ndarray) -> np.ndarray:
        """Return per-byte label probabilities with shape (position, label, column). All are 0 at `PAD`."""
        return self._label(
            symbols, self._forward.run(symbols), self._backward.run(symbols[::-1])
        )

    def label_totals(self, get_windows: Windows, continues: np.ndarray) -> np.ndarray:
        """Sum per-byte probabilities into a (window, label) array, matching a single pass over each full sequence."""
        last_index = len(continues) - 1
        forward = self._forward.carry(get_windows, continues)
        backward = self._backward.carry(
            lambda batch: get_windows(last_index - batch)[::-1],
            np.roll(continues, -1)[::-1],
        )[::-1]
        totals = np.zeros((len(continues), len(self._bias)))
        for batch in _split_into_batches(np.arange(len(continues))):
            symbols = get_windows(batch)
            passes = self._forward.run(symbols, forward[batch]), self._backward.run(
                symbols[::-1], backward[batch]
            )
            totals[batch] = self._label(symbols, *passes).sum(axis=0).T
        return totals

    def gradients(self, symbols: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy loss over all bytes, given one target label per column."""
        forward = list(self._forward.run(symbols))
        backward = list(self._backward.run(symbols[::-1]))
        d_logits = self._label(symbols, iter(forward), iter(backward))
        valid_mask = symbols != PAD
        d_logits[:, labels, np.arange(len(labels))] -= valid_mask
        d_logits /= valid_mask.sum()
        return [
            *self._forward.gradients(symbols, forward, d_logits),
            *self._backward.gradients(symbols[::-1], backward, d_logits[::-1]),
            d_logits.sum(axis=(0, 2))[:, None],
        ]
