"""NumPy implementation of a bidirectional GRU with attention pooling, including backpropagation.

The network takes a batch of windows with shape (position, window, input) and returns one logit per window.
"""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * values) + 0.5


def init_weights(n_inputs: int, n_hidden: int, rng: np.random.Generator) -> Weights:
    """Initialise the weights. Axis 0 of the GRU weights is the direction; gate order is update, reset, candidate."""
    weights = {
        "input": rng.normal(0, n_inputs**-0.5, (2, 3 * n_hidden, n_inputs)),
        "recurrent": rng.normal(0, 0.5 * n_hidden**-0.5, (2, 3 * n_hidden, n_hidden)),
        "bias": np.zeros((2, 3 * n_hidden, 1)),
        "attention": np.zeros(2 * n_hidden),
        "output": rng.normal(0, 0.1, 2 * n_hidden),
        "output_bias": np.full(1, -2),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


class ForwardPass:
    """A forward pass. ``word_mask`` has shape (position, window) and is false for padding, which is ignored."""

    def __init__(self, weights: Weights, inputs: np.ndarray, word_mask: np.ndarray):
        self.weights, self.steps = weights, []
        n_positions, n_windows = word_mask.shape
        n_hidden = weights["recurrent"].shape[-1]
        # Process both directions together, with windows on the last axis so that each gate is contiguous.
        self.inputs = np.stack([inputs, inputs[::-1]], axis=1).swapaxes(2, 3)
        update_mask = np.stack([word_mask, word_mask[::-1]], axis=1)[:, :, None].astype(
            np.float32
        )
        self.states = np.zeros((n_positions + 1, 2, n_hidden, n_windows), np.float32)
        for t, state in enumerate(self.states[:-1]):
            input_proj = weights["input"] @ self.inputs[t] + weights["bias"]
            hidden_proj = weights["recurrent"] @ state
            gates = sigmoid(input_proj[:, :-n_hidden] + hidden_proj[:, :-n_hidden])
            update = gates[:, :n_hidden] * update_mask[t]
            reset = gates[:, n_hidden:]
            candidate = np.tanh(
                input_proj[:, -n_hidden:] + reset * hidden_proj[:, -n_hidden:]
            )
            self.states[t + 1] = state + update * (candidate - state)
            self.steps.append((update, reset, candidate, hidden_proj[:, -n_hidden:]))

        self.outputs = np.concatenate(
            [self.states[1:, 0], self.states[:0:-1, 1]], axis=1
        )
        attention_scores = np.where(
            word_mask, weights["attention"] @ self.outputs, np.float32(-np.inf)
        )
        self.shares = np.exp(attention_scores - attention_scores.max(axis=0))
        self.shares /= self.shares.sum(axis=0)
        self.evidence = weights["output"] @ self.outputs
        self.pooled = (self.shares * self.evidence).sum(axis=0)
        self.logits = self.pooled + weights["output_bias"]

    def gradients(self, grad_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate ``grad_logits`` and return the loss gradients with respect to the weights and the inputs."""
        weights = self.weights
        n_hidden = self.states.shape[2]
        grad_word_logits = self.shares * grad_logits
        grad_attention_scores = grad_word_logits * (self.evidence - self.pooled)
        grad_outputs = weights["output"][:, None] * grad_word_logits[:, None]
        grad_outputs += weights["attention"][:, None] * grad_attention_scores[:, None]
        grad_new_state = np.stack(
            [grad_outputs[:, :n_hidden], grad_outputs[::-1, n_hidden:]], axis=1
        )
        grad_input_proj = np.empty(
            (len(self.steps), 2, 3 * n_hidden, len(grad_logits)), np.float32
        )
        grad_hidden_proj = np.empty_like(grad_input_proj)
        grad_state = 0
        for t, (update, reset, candidate, hidden_proj) in reversed(
            list(enumerate(self.steps))
        ):
            grad_state = grad_state + grad_new_state[t]
            grad_candidate = grad_state * update * (1 - candidate**2)
            grad_update = (
                grad_state * (candidate - self.states[t]) * update * (1 - update)
            )
            grad_reset = grad_candidate * hidden_proj * reset * (1 - reset)
            np.concatenate(
                [grad_update, grad_reset, grad_candidate],
                axis=1,
                out=grad_input_proj[t],
            )
            np.concatenate(
                [grad_update, grad_reset, grad_candidate * reset],
                axis=1,
                out=grad_hidden_proj[t],
            )
            grad_state = (
                grad_state * (1 - update)
                + weights["recurrent"].mT @ grad_hidden_proj[t]
            )
        grad_inputs = grad_input_proj.mT @ weights["input"]
        return {
            "input": (grad_input_proj @ self.inputs.mT).sum(axis=0),
            "recurrent": (grad_hidden_proj @ self.states[:-1].mT).sum(axis=0),
            "bias": grad_input_proj.sum(axis=0).sum(axis=-1, keepdims=True),
            "attention": np.einsum("phw,pw->h", self.outputs, grad_attention_scores),
            "output": np.einsum("phw,pw->h", self.outputs, grad_word_logits),
            "output_bias": grad_logits.sum(keepdims=True),
        }, grad_inputs[:, 0] + grad_inputs[::-1, 1]


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates ``weights`` in place."""

    def __init__(self, weights: Weights):
        self.weights, self.n_steps = weights, 0
        self.moments = {
            name: np.zeros((2, *values.shape), np.float32)
            for name, values in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self.n_steps += 1
        learning_rate *= (1 - 0.99**self.n_steps) ** 0.5 / (1 - 0.9**self.n_steps)
        for name, gradient in gradients.items():
            first_moment, second_moment = self.moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            self.weights[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-3)
            )
