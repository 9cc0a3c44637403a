"""A bidirectional GRU with attention pooling: forward pass, backward pass and optimiser.

The batch of windows is the last array axis, so every operation runs over long contiguous rows. Both directions
are stacked on an axis of length 2 and computed in the same time step.
"""

from dataclasses import dataclass

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    result = np.tanh(values * 0.5)
    result += 1
    result *= 0.5
    return result


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize random weights. The gate axis is ordered as reset gate, update gate, candidate state."""

    def sample_weights(*shape: int) -> np.ndarray:
        return (rng.standard_normal(shape) / np.sqrt(shape[-1])).astype(np.float32)

    return {
        "input": sample_weights(2, 3 * hidden_size, input_size),
        "bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
        "recurrent": sample_weights(2, 3 * hidden_size, hidden_size) / 2,
        "attention": sample_weights(2 * hidden_size),
        "output": sample_weights(2 * hidden_size),
        "offset": np.zeros(1, np.float32),
    }


@dataclass
class ForwardPass:
    """Forward pass output: per-window logits, per-word attention weights and activations cached for backpropagation."""

    logits: np.ndarray
    attention: np.ndarray
    states: np.ndarray
    votes: np.ndarray
    steps: list[tuple[np.ndarray, ...]]


def forward(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray, remember: bool = False
) -> ForwardPass:
    """Run a forward pass on `inputs` of shape (steps, features, windows), ignoring padding where `mask` is false."""
    seq_len, _, batch_size = inputs.shape
    hidden_size = weights["recurrent"].shape[2]
    update_mask = mask.astype(inputs.dtype)[:, None, :]
    state = np.zeros((2, hidden_size, batch_size), inputs.dtype)
    cache = []
    states = np.empty((seq_len, 2, hidden_size, batch_size), inputs.dtype)
    for step in range(seq_len):
        positions = [step, seq_len - 1 - step]
        step_input = inputs[positions]
        input_proj = weights["input"] @ step_input
        input_proj += weights["bias"]
        hidden_proj = weights["recurrent"] @ state
        gates = sigmoid(
            input_proj[:, : 2 * hidden_size] + hidden_proj[:, : 2 * hidden_size]
        )
        reset = gates[:, :hidden_size]
        update = gates[:, hidden_size:] * update_mask[positions]
        candidate = np.tanh(
            input_proj[:, 2 * hidden_size :] + reset * hidden_proj[:, 2 * hidden_size :]
        )
        if remember:
            cache.append(
                (
                    step_input,
                    state,
                    reset,
                    update,
                    candidate,
                    hidden_proj[:, 2 * hidden_size :],
                )
            )
        state = state + update * (candidate - state)
        states[positions, [0, 1]] = state
    states = states.reshape(seq_len, 2 * hidden_size, batch_size)
    scores = np.where(mask, weights["attention"] @ states, -1e9)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    # The output layer is linear, so it can be applied to each hidden state before pooling.
    word_logits = weights["output"] @ states
    return ForwardPass(
        (attention * word_logits).sum(axis=0) + weights["offset"],
        attention,
        states,
        word_logits,
        cache,
    )


def backward(
    weights: Weights, outputs: ForwardPass, d_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Backpropagate through time to get weight and input gradients. Requires a forward pass with `remember=True`."""
    seq_len, state_size, batch_size = outputs.states.shape
    d_word_logits = outputs.attention * d_logits
    d_scores = d_word_logits * (outputs.votes - (outputs.logits - weights["offset"]))
    gradients = {
        name: np.zeros_like(weights[name]) for name in ("input", "bias", "recurrent")
    } | {
        "attention": np.einsum("tfw,tw->f", outputs.states, d_scores),
        "output": np.einsum("tfw,tw->f", outputs.states, d_word_logits),
        "offset": d_logits.sum(keepdims=True),
    }
    d_states = (
        weights["output"][:, None] * d_word_logits[:, None]
        + weights["attention"][:, None] * d_scores[:, None]
    )
    d_states = d_states.reshape(seq_len, 2, state_size // 2, batch_size)
    d_inputs = np.zeros(
        (seq_len, weights["input"].shape[2], batch_size), d_states.dtype
    )
    d_state = np.zeros_like(d_states[0])
    for step in reversed(range(seq_len)):
        positions = [step, seq_len - 1 - step]
        step_input, prev_state, reset, update, candidate, hidden_proj = outputs.steps[
            step
        ]
        d_state = d_state + d_states[positions, [0, 1]]
        d_candidate = d_state * update * (1 - candidate**2)
        d_update = d_state * (candidate - prev_state) * update * (1 - update)
        d_reset = d_candidate * hidden_proj * reset * (1 - reset)
        d_input_proj = np.concatenate([d_reset, d_update, d_candidate], axis=1)
        d_hidden_proj = np.concatenate([d_reset, d_update, d_candidate * reset], axis=1)
        gradients["input"] += d_input_proj @ step_input.mT
        gradients["bias"] += d_input_proj.sum(axis=2, keepdims=True)
        gradients["recurrent"] += d_hidden_proj @ prev_state.mT
        for position, d_step_input in zip(
            positions, weights["input"].mT @ d_input_proj, strict=True
        ):
            d_inputs[position] += d_step_input
        d_state = d_state * (1 - update) + weights["recurrent"].mT @ d_hidden_proj
    return gradients, d_inputs


class Adam:
    """The Adam optimiser (Kingma and Ba). Updates the weights in place."""

    def __init__(self, weights: Weights):
        self._weights, self._steps = weights, 0
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Apply one weight update using the given gradients."""
        self._steps += 1
        learning_rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.01 * (gradient**2 - self._squares[name])
            self._weights[name] -= (
                learning_rate
                * self._means[name]
                / (np.sqrt(self._squares[name]) + 1e-7)
            )
