"""Forward and backward passes of a bidirectional GRU with attention pooling.

Inputs have shape (steps, features, windows). Both directions are stacked along one axis, so each
step is a batched matrix multiplication over both directions and all windows.
"""

from __future__ import annotations

import numpy as np

Parameters = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 * np.tanh(0.5 * values) + 0.5


def init_parameters(n_inputs: int, hidden: int, rng: np.random.Generator) -> Parameters:
    """Initialize small random weights, with one unit per direction attending to the first input."""
    shapes = {
        "input": (2, 3 * hidden, n_inputs),
        "recurrent": (2, 3 * hidden, hidden),
        "gate_bias": (2, 3 * hidden, 1),
        "attention": (2 * hidden,),
        "output": (2 * hidden,),
        "bias": (1,),
    }
    weights = {
        name: rng.normal(0, 0.1, shapes[name]).astype(np.float32) for name in shapes
    }
    weights["input"][:, 2 * hidden, 0] = 1
    weights["attention"][::hidden] = weights["output"][::hidden] = 3
    return weights


def forward(
    weights: Parameters,
    inputs: np.ndarray,
    attention_mask: np.ndarray,
    tape: list | None = None,
) -> np.ndarray:
    """Return the logit of each window, attending only to steps where ``attention_mask`` is true.

    If ``tape`` is given, the activations needed by ``backward`` are appended to it.
    """
    n_steps, _, n_windows = inputs.shape
    hidden = weights["recurrent"].shape[2]
    state = np.zeros((2, hidden, n_windows), inputs.dtype)
    states = np.empty((n_steps, 2 * hidden, n_windows), inputs.dtype)
    for step in range(n_steps):
        input_proj = weights["input"] @ inputs[[step, -1 - step]] + weights["gate_bias"]
        hidden_proj = weights["recurrent"] @ state
        gates = sigmoid(input_proj[:, : 2 * hidden] + hidden_proj[:, : 2 * hidden])
        reset = gates[:, :hidden]
        update = gates[:, hidden:]
        candidate_proj = hidden_proj[:, 2 * hidden :]
        candidate = np.tanh(input_proj[:, 2 * hidden :] + reset * candidate_proj)
        if tape is not None:
            tape.append((state, reset, update, candidate_proj, candidate))
        state = candidate + update * (state - candidate)
        states[step, :hidden], states[-1 - step, hidden:] = state

    scores = np.where(attention_mask, weights["attention"] @ states, -1e9)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    step_logits = weights["output"] @ states
    pooled = (attention * step_logits).sum(axis=0)
    if tape is not None:
        tape.append((states, attention, step_logits - pooled))
    return pooled + weights["bias"]


def backward(
    weights: Parameters, inputs: np.ndarray, tape: list, d_logits: np.ndarray
) -> tuple[Parameters, np.ndarray]:
    """Backpropagate the logit gradients and return the weight and input gradients."""
    *steps, (states, attention, centered_logits) = tape
    n_steps = len(steps)
    hidden = weights["recurrent"].shape[2]
    d_step_logits = attention * d_logits
    d_scores = attention * centered_logits * d_logits
    d_states = d_step_logits[:, None] * weights["output"][:, None]
    d_states += d_scores[:, None] * weights["attention"][:, None]
    d_states = np.stack([d_states[:, :hidden], d_states[::-1, hidden:]], axis=1)

    d_input_proj, d_hidden_proj = np.empty(
        (2, n_steps, 2, 3 * hidden, len(d_logits)), inputs.dtype
    )
    d_hidden = np.zeros_like(d_states[0])
    for step, (state, reset, update, candidate_proj, candidate) in reversed(
        list(enumerate(steps))
    ):
        d_hidden = d_hidden + d_states[step]
        d_candidate = d_hidden * (1 - update) * (1 - candidate * candidate)
        d_reset = d_candidate * candidate_proj * reset * (1 - reset)
        d_update = d_hidden * (state - candidate) * update * (1 - update)
        d_input_proj[step] = np.concatenate([d_reset, d_update, d_candidate], axis=1)
        d_hidden_proj[step] = np.concatenate(
            [d_reset, d_update, d_candidate * reset], axis=1
        )
        d_hidden = d_hidden * update + weights["recurrent"].mT @ d_hidden_proj[step]

    gradients = {
        "input": (d_input_proj @ np.stack([inputs, inputs[::-1]], axis=1).mT).sum(
            axis=0
        ),
        "recurrent": (d_hidden_proj @ np.stack([step[0] for step in steps]).mT).sum(
            axis=0
        ),
        "gate_bias": d_input_proj.sum(axis=0).sum(axis=-1, keepdims=True),
        "attention": np.einsum("shw,sw->h", states, d_scores),
        "output": np.einsum("shw,sw->h", states, d_step_logits),
        "bias": d_logits.sum(keepdims=True),
    }
    d_inputs = weights["input"].mT @ d_input_proj
    return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]
