"""A NumPy implementation of a bidirectional GRU (Cho et al., 2014) that labels every byte.

The input is a batch of *segments*: a byte array of shape (time steps, segments), padded with ``PADDING``.
Gates use the softsign activation x / (1 + |x|), which costs a quarter as much as tanh in NumPy.
"""

from collections.abc import Iterable

import numpy as np

PADDING = 256
N_SYMBOLS = 257

UPDATE, RESET, CANDIDATE = range(3)
GATES = slice(UPDATE, CANDIDATE)

# Adam's decay rates for the first and second moments, and the gradient clipping threshold.
MEAN_DECAY, SQUARE_DECAY = 0.9, 0.99
MAX_GRADIENT_NORM = 1.0


def _softsign_in_place(values: np.ndarray) -> None:
    scale = np.abs(values)
    scale += 1
    values /= scale


def _bidirectional_indices(segments: np.ndarray) -> np.ndarray:
    """Return the input embedding indices for each time step and direction."""
    return np.stack([segments, segments[::-1] + N_SYMBOLS], axis=1).astype(np.intp)


class ByteTagger:
    """A byte-level GRU tagger that computes both directions at once along a dedicated axis.

    ``inputs`` maps a byte directly to its three gate inputs. The ``PADDING`` rows stay zero, so the initial hidden
    state is still zero when the backward direction reaches a segment's last byte.
    """

    def __init__(
        self,
        n_labels: int,
        hidden: int,
        rng: np.random.Generator,
        dtype: type = np.float32,
    ):
        self.inputs = rng.normal(0, 0.5, (3, 2 * N_SYMBOLS, hidden)).astype(dtype)
        self.inputs[:, PADDING::N_SYMBOLS] = 0
        self.recurrent = rng.normal(0, hidden**-0.5, (3, 2, hidden, hidden)).astype(
            dtype
        )
        self.outputs = rng.normal(0, hidden**-0.5, (2, n_labels, hidden)).astype(dtype)
        self.bias = np.zeros((n_labels, 1), dtype)

    @property
    def parameters(self) -> list[np.ndarray]:
        """All trainable weights, in the same order as ``gradients``."""
        return [self.inputs, self.recurrent, self.outputs, self.bias]

    def _advance(
        self, state: np.ndarray, symbols: np.ndarray, out: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Write the next state to ``out``. Return the gate and candidate activations and the recurrent projection."""
        recurrent_proj = state @ self.recurrent
        activations = self.inputs.take(symbols, axis=1)
        gates = activations[GATES]
        candidate = activations[CANDIDATE]
        gates += recurrent_proj[GATES]
        _softsign_in_place(gates)
        gates *= 0.5
        gates += 0.5
        candidate += gates[RESET] * recurrent_proj[CANDIDATE]
        _softsign_in_place(candidate)
        np.subtract(candidate, state, out=out)
        out *= gates[UPDATE]
        out += state
        return activations, recurrent_proj

    def _states(self, symbols: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Return the initial state and the state after each step. ``cache`` collects values for backpropagation."""
        states = np.empty(
            (len(symbols) + 1, *symbols.shape[1:], self.inputs.shape[-1]),
            self.inputs.dtype,
        )
        states[0] = 0
        for step, step_symbols in enumerate(symbols):
            intermediates = self._advance(states[step], step_symbols, states[step + 1])
            if cache is not None:
                cache.append(intermediates)
        return states

    def _softmax(self, states: np.ndarray) -> np.ndarray:
        scores = self.outputs[0] @ states[1:, 0].mT
        scores += self.outputs[1] @ states[:0:-1, 1].mT
        scores += self.bias
        # States lie between -1 and 1, so the logits are bounded by the weights and can't overflow.
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores

    def probabilities(self, segments: np.ndarray) -> np.ndarray:
        """Return label probabilities of shape (time steps, labels, segments), with zeros at padded positions."""
        probabilities = self._softmax(self._states(_bidirectional_indices(segments)))
        probabilities *= (segments != PADDING).astype(probabilities.dtype)[:, None]
        return probabilities

    def gradients(self, segments: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute mean cross-entropy gradients by backpropagation through time. Each byte takes its segment's label."""
        symbols = _bidirectional_indices(segments)
        cache = []
        states = self._states(symbols, cache)
        grad_logits = self._softmax(states)
        grad_logits[:, labels, np.arange(len(labels))] -= 1
        grad_logits *= (segments != PADDING)[:, None] / np.count_nonzero(
            segments != PADDING
        )
        grad_per_direction = np.stack([grad_logits, grad_logits[::-1]], axis=1)
        grad_from_outputs = grad_per_direction.mT @ self.outputs

        grad_preactivations = np.empty(
            (3, *grad_from_outputs.shape), grad_from_outputs.dtype
        )
        grad_recurrent = np.zeros_like(self.recurrent)
        grad_state = 0
        for step, (activations, recurrent_proj) in reversed(list(enumerate(cache))):
            grad_state = grad_state + grad_from_outputs[step]
            grad_step = grad_preactivations[:, step]
            grad_step[CANDIDATE] = (
                grad_state
                * activations[UPDATE]
                * np.square(1 - np.abs(activations[CANDIDATE]))
            )
            grad_step[UPDATE] = grad_state * (activations[CANDIDATE] - states[step])
            grad_step[RESET] = grad_step[CANDIDATE] * recurrent_proj[CANDIDATE]
            grad_step[GATES] *= 2 * np.square(0.5 - np.abs(activations[GATES] - 0.5))
            grad_proj = grad_step.copy()
            grad_proj[CANDIDATE] *= activations[RESET]
            grad_recurrent += states[step].mT @ grad_proj
            grad_state = grad_state * (1 - activations[UPDATE]) + (
                grad_proj @ self.recurrent.mT
            ).sum(axis=0)

        hidden = self.inputs.shape[-1]
        flat_indices = (symbols[..., None] * hidden + np.arange(hidden)).ravel()
        grad_inputs = np.stack(
            [
                np.bincount(flat_indices, grad.ravel(), self.inputs[0].size)
                for grad in grad_preactivations
            ]
        )
        grad_inputs = grad_inputs.reshape(self.inputs.shape)
        grad_inputs[:, PADDING::N_SYMBOLS] = 0
        return [
            grad_inputs,
            grad_recurrent,
            (grad_per_direction @ states[1:]).sum(axis=0),
            grad_logits.sum(axis=(0, 2))[:, None],
        ]

    def fit(
        self,
        batches: Iterable[tuple[np.ndarray, np.ndarray]],
        learning_rates: Iterable[float],
    ) -> None:
        """Run one Adam update per batch of segments and labels, using the corresponding learning rate."""
        first_moments, second_moments = (
            [np.zeros_like(weights) for weights in self.parameters] for _ in range(2)
        )
        for step, (batch, lr) in enumerate(zip(batches, learning_rates), start=1):
            gradients = self.gradients(*batch)
            norm = np.sqrt(sum(np.square(gradient).sum() for gradient in gradients))
            bias_corrected_lr = (
                lr * np.sqrt(1 - SQUARE_DECAY**step) / (1 - MEAN_DECAY**step)
            )
            for weights, gradient, m, v in zip(
                self.parameters, gradients, first_moments, second_moments
            ):
                gradient = gradient / max(1, norm / MAX_GRADIENT_NORM)
                m += (1 - MEAN_DECAY) * (gradient - m)
                v += (1 - SQUARE_DECAY) * (np.square(gradient) - v)
                weights -= bias_corrected_lr * m / (np.sqrt(v) + 1e-8)
