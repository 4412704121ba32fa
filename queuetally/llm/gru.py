"""NumPy forward and backward passes for a bidirectional GRU with attention pooling.

Arrays are laid out as (step, direction, feature, sequence), so that each gate is one contiguous block.
"""

from typing import NamedTuple

import numpy as np

Weights = dict[str, np.ndarray]


class ForwardCache(NamedTuple):
    """The ``logits`` of a forward pass, and the activations cached for the backward pass."""

    logits: np.ndarray
    inputs: np.ndarray
    states: np.ndarray
    gates: np.ndarray
    features: np.ndarray
    attention: np.ndarray
    evidence: np.ndarray


def init_weights(n_inputs: int, n_hidden: int, rng: np.random.Generator) -> Weights:
    """Randomly initialize the weights. Matrix rows are ordered as update gate, reset gate, candidate state."""

    def sample_normal(*shape: int) -> np.ndarray:
        return rng.standard_normal(shape, np.float32) / np.float32(np.sqrt(shape[-1]))

    return {
        "input": sample_normal(2, 3 * n_hidden, n_inputs),
        "recurrent": sample_normal(2, 3 * n_hidden, n_hidden) / 2,
        "gate_bias": np.zeros((2, 3 * n_hidden, 1), np.float32),
        "attention": sample_normal(2 * n_hidden),
        "output": sample_normal(2 * n_hidden),
        "output_bias": np.zeros(1, np.float32),
    }


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def forward(weights: Weights, inputs: np.ndarray, mask: np.ndarray) -> ForwardCache:
    """Run the forward pass on ``inputs`` (step, feature, sequence). Attention ignores steps where ``mask`` is false."""
    n_steps, _, n_sequences = inputs.shape
    n_hidden = weights["recurrent"].shape[-1]
    bidirectional_inputs = np.stack([inputs, inputs[::-1]], axis=1)
    gates = weights["input"] @ bidirectional_inputs
    states = np.zeros((n_steps + 1, 2, n_hidden, n_sequences), inputs.dtype)
    for prev_state, gate, next_state in zip(states, gates, states[1:]):
        gate += weights["gate_bias"]
        hidden_proj = weights["recurrent"] @ prev_state
        gate[:, : 2 * n_hidden] = sigmoid(
            gate[:, : 2 * n_hidden] + hidden_proj[:, : 2 * n_hidden]
        )
        update = gate[:, :n_hidden]
        reset = gate[:, n_hidden : 2 * n_hidden]
        candidate = gate[:, 2 * n_hidden :]
        np.tanh(candidate + reset * hidden_proj[:, 2 * n_hidden :], out=candidate)
        np.add(prev_state, update * (candidate - prev_state), out=next_state)
    features = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)
    scores = np.where(mask, weights["attention"] @ features, -np.inf)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    step_logits = weights["output"] @ features
    logits = (attention * step_logits).sum(axis=0) + weights["output_bias"]
    return ForwardCache(
        logits, bidirectional_inputs, states, gates, features, attention, step_logits
    )


def backward(
    weights: Weights, cache: ForwardCache, d_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Backpropagate ``d_logits`` and return the gradients with respect to the weights and the inputs."""
    n_hidden = weights["recurrent"].shape[-1]
    d_step_logits = cache.attention * d_logits
    d_scores = d_step_logits * (
        cache.evidence - (cache.logits - weights["output_bias"])
    )
    d_features = (
        weights["output"][:, None] * d_step_logits[:, None]
        + weights["attention"][:, None] * d_scores[:, None]
    )
    d_outputs = np.stack(
        [d_features[:, :n_hidden], d_features[::-1, n_hidden:]], axis=1
    )

    prev_states = cache.states[:-1]
    update, reset, candidate = np.split(cache.gates, 3, axis=2)
    candidate_deriv = update * (1 - candidate**2)
    update_deriv = (candidate - prev_states) * update * (1 - update)
    reset_deriv = (
        candidate_deriv
        * (weights["recurrent"][:, 2 * n_hidden :] @ prev_states)
        * reset
        * (1 - reset)
    )
    d_gates = np.concatenate([update_deriv, reset_deriv, candidate_deriv], axis=2)
    d_hidden_proj = np.concatenate(
        [update_deriv, reset_deriv, candidate_deriv * reset], axis=2
    )
    d_state = 0
    for step in reversed(range(len(prev_states))):
        d_state = d_state + d_outputs[step]
        d_state_tiled = np.concatenate([d_state] * 3, axis=1)
        d_gates[step] *= d_state_tiled
        d_hidden_proj[step] *= d_state_tiled
        d_state = (
            d_state * (1 - update[step]) + weights["recurrent"].mT @ d_hidden_proj[step]
        )

    gradients = {
        "input": (d_gates @ cache.inputs.mT).sum(axis=0),
        "recurrent": (d_hidden_proj @ prev_states.mT).sum(axis=0),
        "gate_bias": d_gates.sum(axis=(0, 3))[..., None],
        "attention": np.einsum("tfs,ts->f", cache.features, d_scores),
        "output": np.einsum("tfs,ts->f", cache.features, d_step_logits),
        "output_bias": d_logits.sum(keepdims=True),
    }
    d_inputs = weights["input"].mT @ d_gates
    return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]
