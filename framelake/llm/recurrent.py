"""A bidirectional GRU with attention pooling and manual backpropagation."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class _StepCache(NamedTuple):
    """Activations from one time step, cached for backpropagation. Arrays hold both directions.

    ``keep`` is the update gate, ``proposal`` is the candidate state, and ``recalled`` is the
    candidate's hidden-state projection before the reset gate is applied.
    """

    inputs: np.ndarray
    previous: np.ndarray
    keep: np.ndarray
    reset: np.ndarray
    recalled: np.ndarray
    proposal: np.ndarray


class AttentiveGru:
    """Maps windows of input vectors, shaped (time, window, feature), to one logit each.

    A GRU (Cho et al., 2014) encodes the window in both directions. The concatenated hidden states
    are pooled with attention over all positions and passed to a linear output layer.
    """

    def __init__(
        self, input_size: int, hidden_size: int, rng: np.random.Generator
    ) -> None:
        def init_normal(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

        self.hidden = hidden_size
        self.weights: Weights = {
            "input": init_normal(2, 3 * hidden_size, input_size),
            "recurrent": init_normal(2, 3 * hidden_size, hidden_size),
            "gate_bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
            "attention": init_normal(2 * hidden_size),
            "output": init_normal(2 * hidden_size),
            "output_bias": np.zeros(1, np.float32),
        }

    def logits(self, windows: np.ndarray) -> np.ndarray:
        attention, step_logits = self._attend(self._states(windows))
        return (attention * step_logits).sum(0) + self.weights["output_bias"]

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[Weights, np.ndarray]:
        """Return the mean cross-entropy gradients with respect to the weights and the windows."""
        steps: list[_StepCache] = []
        states = self._states(windows, steps.append)
        attention, step_logits = self._attend(states)
        pooled = (attention * step_logits).sum(0)

        d_logit = (sigmoid(pooled + self.weights["output_bias"]) - labels) / len(labels)
        d_step_logits = attention * d_logit
        d_scores = d_step_logits * (step_logits - pooled)
        d_states = (
            self.weights["output"][:, None] * d_step_logits[:, None]
            + self.weights["attention"][:, None] * d_scores[:, None]
        )
        gradients, d_windows = self._through_time(steps, d_states)
        gradients["attention"] = np.einsum("thw,tw->h", states, d_scores)
        gradients["output"] = np.einsum("thw,tw->h", states, d_step_logits)
        gradients["output_bias"] = d_logit.sum(keepdims=True)
        return gradients, d_windows

    def _states(
        self, windows: np.ndarray, on_step: Callable[[_StepCache], None] | None = None
    ) -> np.ndarray:
        (seq_len, batch_size, _), dim = windows.shape, self.hidden
        state = np.zeros((2, dim, batch_size), windows.dtype)
        states = np.empty((seq_len, 2, dim, batch_size), windows.dtype)
        for t in range(seq_len):
            inputs = windows[[t, -1 - t]]
            input_proj = (
                self.weights["input"] @ inputs.swapaxes(1, 2)
                + self.weights["gate_bias"]
            )
            hidden_proj = self.weights["recurrent"] @ state
            gates = sigmoid(input_proj[:, : 2 * dim] + hidden_proj[:, : 2 * dim])
            update = gates[:, :dim]
            reset = gates[:, dim:]
            candidate_proj = hidden_proj[:, 2 * dim :]
            candidate = np.tanh(input_proj[:, 2 * dim :] + reset * candidate_proj)
            if on_step:
                on_step(
                    _StepCache(inputs, state, update, reset, candidate_proj, candidate)
                )
            state = candidate + update * (state - candidate)
            states[t, 0], states[-1 - t, 1] = state
        return states.reshape(seq_len, 2 * dim, batch_size)

    def _attend(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        scores = self.weights["attention"] @ states
        attention = np.exp(scores - scores.max(0))
        return attention / attention.sum(0), self.weights["output"] @ states

    def _through_time(
        self, steps: list[_StepCache], d_states: np.ndarray
    ) -> tuple[Weights, np.ndarray]:
        dim, weights = self.hidden, self.weights
        gradients = {
            name: 0 * weights[name] for name in ("input", "recurrent", "gate_bias")
        }
        d_windows = np.zeros((len(steps), *steps[0].inputs.shape[1:]), d_states.dtype)
        d_next = 0
        for t, step in reversed(list(enumerate(steps))):
            d_state = d_next + np.stack([d_states[t, :dim], d_states[-1 - t, dim:]])
            d_candidate = d_state * (1 - step.keep) * (1 - step.proposal**2)
            d_update = (
                d_state * (step.previous - step.proposal) * step.keep * (1 - step.keep)
            )
            d_reset = d_candidate * step.recalled * step.reset * (1 - step.reset)
            d_input_proj = np.concatenate([d_update, d_reset, d_candidate], axis=1)
            d_hidden_proj = np.concatenate(
                [d_update, d_reset, d_candidate * step.reset], axis=1
            )

            gradients["input"] += d_input_proj @ step.inputs
            gradients["recurrent"] += d_hidden_proj @ step.previous.swapaxes(1, 2)
            gradients["gate_bias"] += d_input_proj.sum(2, keepdims=True)
            d_forward, d_backward = d_input_proj.swapaxes(1, 2) @ weights["input"]
            d_windows[t] += d_forward
            d_windows[-1 - t] += d_backward
            d_next = (
                d_state * step.keep
                + weights["recurrent"].swapaxes(1, 2) @ d_hidden_proj
            )
        return gradients, d_windows


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates weights in place."""

    def __init__(self, weights: Weights) -> None:
        self._weights = weights
        self._means = {name: np.zeros_like(value) for name, value in weights.items()}
        self._squares = {name: np.zeros_like(value) for name, value in weights.items()}
        self._steps = 0

    def step(self, gradients: Mapping[str, np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.001 * (gradient**2 - self._squares[name])
            first_moment = self._means[name] / (1 - 0.9**self._steps)
            second_moment = self._squares[name] / (1 - 0.999**self._steps)
            self._weights[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
