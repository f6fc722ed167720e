"""A bidirectional GRU that classifies every byte of a window.

Both directions are computed in the same pass, with the backward one reading the reversed window. Shapes in the comments
use T (time steps), B (batch size), H (hidden units) and C (classes).
"""

from collections.abc import Iterable
from typing import NamedTuple, Self

import numpy as np

# Right-pads a window. Its input weights stay zero, so the backward hidden state is zero until it reaches the text.
PAD_ID = 256
_VOCAB_SIZE = PAD_ID + 1


class ByteGru(NamedTuple):
    """GRU weights. The leading axis of size 3 indexes the update gate, the reset gate and the candidate state."""

    inputs: np.ndarray  # 3, 2 * vocab size, H
    recurrent: np.ndarray  # 3, 2, H, H
    outputs: np.ndarray  # 2, C, H
    bias: np.ndarray  # C, 1

    @classmethod
    def initial(
        cls, n_classes: int, hidden_size: int, rng: np.random.Generator
    ) -> Self:
        inputs = rng.normal(0, 0.3, (3, 2 * _VOCAB_SIZE, hidden_size))
        # Bias the update gates towards the previous state, so gradients propagate over many steps early in training.
        inputs[0] += 1.0
        inputs[:, PAD_ID::_VOCAB_SIZE] = 0
        recurrent = rng.normal(
            0, 0.3 / hidden_size**0.5, (3, 2, hidden_size, hidden_size)
        )
        outputs = rng.normal(0, 1 / hidden_size**0.5, (2, n_classes, hidden_size))
        return cls(
            *(
                param.astype(np.float32)
                for param in (inputs, recurrent, outputs, np.zeros((n_classes, 1)))
            )
        )

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Map byte ids (B, T) to class probabilities (T, C, B), which are zero at padded positions."""
        return self._classify(self._states(_bidirectional_indices(windows)), windows)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> Self:
        """Compute the gradient of the mean per-byte cross-entropy using backpropagation through time.

        `labels` holds the target class for each position of `windows`.
        """
        input_ids = _bidirectional_indices(windows)
        cache = []
        states = self._states(input_ids, cache)
        mask = (windows != PAD_ID).T[:, None]
        one_hot = labels.T[:, None] == np.arange(len(self.bias))[:, None]
        d_logits = (self._classify(states, windows) - (one_hot & mask)) / int(
            mask.sum()
        )
        d_direction_logits = np.stack([d_logits, d_logits[::-1]], axis=1)
        d_states = d_direction_logits.swapaxes(2, 3) @ self.outputs

        d_input_proj = np.empty((3, *d_states.shape), states.dtype)
        d_recurrent = np.zeros_like(self.recurrent)
        d_carry = 0
        for step in reversed(range(len(input_ids))):
            (update, reset), candidate, hidden_proj = cache[step]
            prev_state = states[step]
            d_state = d_states[step] + d_carry
            d_candidate = d_state * (1 - update) * (1 - candidate * candidate)
            d_update = d_state * (prev_state - candidate) * 2 * update * (1 - update)
            d_reset = d_candidate * hidden_proj * 2 * reset * (1 - reset)
            d_input_proj[:, step] = d_update, d_reset, d_candidate
            d_hidden_proj = np.stack([d_update, d_reset, d_candidate * reset])
            d_recurrent += prev_state.swapaxes(1, 2) @ d_hidden_proj
            d_carry = d_state * update + (
                d_hidden_proj @ self.recurrent.swapaxes(2, 3)
            ).sum(axis=0)

        d_units = np.moveaxis(d_input_proj, -1, 1).reshape(3, -1, input_ids.size)
        d_inputs = np.array(
            [
                [np.bincount(input_ids.ravel(), unit, 2 * _VOCAB_SIZE) for unit in gate]
                for gate in d_units
            ]
        )
        d_inputs[..., PAD_ID::_VOCAB_SIZE] = 0
        d_outputs = (d_direction_logits @ states[1:]).sum(axis=0)
        return ByteGru(
            d_inputs.swapaxes(1, 2),
            d_recurrent,
            d_outputs,
            d_logits.sum(axis=(0, 2))[:, None],
        )

    def fit(
        self,
        batches: Iterable[tuple[np.ndarray, np.ndarray]],
        learning_rates: Iterable[float],
    ) -> None:
        """Update the weights in place, taking one Adam step per learning rate and (windows, labels) batch."""
        first_moments = [np.zeros_like(param) for param in self]
        second_moments = [np.zeros_like(param) for param in self]
        for step, (lr, batch) in enumerate(zip(learning_rates, batches), 1):
            for param, gradient, m, v in zip(
                self, self.gradients(*batch), first_moments, second_moments
            ):
                m += 0.1 * (gradient - m)
                v += 0.01 * (gradient * gradient - v)
                param -= (
                    lr * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
                )

    def _states(self, input_ids: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Return the hidden states (T + 1, 2, B, H), starting from zeros. `cache` collects activations for backprop."""
        states = np.empty(
            (len(input_ids) + 1, *input_ids.shape[1:], self.inputs.shape[-1]),
            self.inputs.dtype,
        )
        states[0] = 0
        for step_ids, prev_state, state in zip(input_ids, states, states[1:]):
            input_proj = self.inputs.take(step_ids, axis=1)
            hidden_proj = prev_state @ self.recurrent
            gates, candidate = input_proj[:2], input_proj[2]
            # (1 + tanh(x)) / 2 equals sigmoid(2x) and is faster to compute in NumPy.
            gates += hidden_proj[:2]
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            candidate += gates[1] * hidden_proj[2]
            np.tanh(candidate, out=candidate)
            np.subtract(prev_state, candidate, out=state)
            state *= gates[0]
            state += candidate
            if cache is not None:
                cache.append((gates, candidate, hidden_proj[2]))
        return states

    def _classify(self, states: np.ndarray, windows: np.ndarray) -> np.ndarray:
        direction_logits = self.outputs @ states[1:].swapaxes(2, 3)
        scores = direction_logits[:, 0] + direction_logits[::-1, 1]
        scores += self.bias
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores *= (windows != PAD_ID).T[:, None] / scores.sum(axis=1, keepdims=True)
        return scores


def _bidirectional_indices(windows: np.ndarray) -> np.ndarray:
    """Return row indices (T, 2, B) into the input weights for each time step and direction."""
    forward = np.ascontiguousarray(windows.T, np.intp)
    return np.stack([forward, forward[::-1] + _VOCAB_SIZE], axis=1)
