"""A bidirectional gated recurrent network with attention pooling, and its gradients, in NumPy.

Arrays are laid out as (step, direction, feature, window), so that every gate is one contiguous
block and both directions advance in the same calls.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

Weights = dict[str, np.ndarray]

# From the gradient of the logits to those of the weights and of the inputs.
Backward = Callable[[np.ndarray], tuple[Weights, np.ndarray]]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """The logistic function, in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def initial_weights(
    features: int, hidden: int, random: np.random.Generator, hints: Sequence[int] = ()
) -> Weights:
    """Random weights for inputs of ``features`` numbers and ``hidden`` units per direction.

    The first unit starts out by passing the features in ``hints`` on to attention and output.
    """
    weights = {
        "input": random.normal(0, features**-0.5, (2, 3 * hidden, features)),
        "state": random.normal(0, 0.5 * hidden**-0.5, (2, 3 * hidden, hidden)),
        "bias": np.zeros((2, 3 * hidden, 1)),
        "attention": np.zeros(2 * hidden),
        "output": random.normal(0, 0.1, 2 * hidden),
        "intercept": np.zeros(1),
    }
    weights["input"][:, 2 * hidden, list(hints)] = 2
    weights["attention"][::hidden] = weights["output"][::hidden] = 2
    return {name: values.astype(np.float32) for name, values in weights.items()}


def run_network(
    weights: Weights, inputs: np.ndarray, present: np.ndarray
) -> tuple[np.ndarray, Backward]:
    """One logit per window, and the function that takes their gradient back.

    Args:
        inputs: The vectors of the words, as (step, window, feature).
        present: Which steps of which windows hold a word. Every window needs one.
    """
    hidden, (steps, windows) = weights["state"].shape[2], present.shape
    update, reset, new = (
        np.s_[:, gate * hidden : (gate + 1) * hidden] for gate in range(3)
    )
    both_ways = np.stack([inputs, inputs[::-1]], axis=1)

    def gates(step: int, state: np.ndarray) -> tuple[np.ndarray, ...]:
        given = weights["input"] @ both_ways[step].mT + weights["bias"]
        recalled = weights["state"] @ state
        opened = sigmoid(given[:, : 2 * hidden] + recalled[:, : 2 * hidden])
        proposal = np.tanh(given[new] + opened[reset] * recalled[new])
        return opened[update], opened[reset], recalled[new], proposal

    states = np.zeros((steps + 1, 2, hidden, windows), inputs.dtype)
    for step in range(steps):
        kept, _, _, proposal = gates(step, states[step])
        states[step + 1] = proposal + kept * (states[step] - proposal)

    in_context = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)
    salience = np.where(present, weights["attention"] @ in_context, -np.inf)
    attention = np.exp(salience - salience.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = np.einsum("sw,sfw->fw", attention, in_context)
    logits = weights["output"] @ pooled + weights["intercept"]

    def backward(d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        d_attention = weights["output"] @ in_context * d_logits
        d_salience = attention * (d_attention - (attention * d_attention).sum(axis=0))
        d_context = np.einsum("f,sw->sfw", weights["output"], attention * d_logits)
        d_context += np.einsum("f,sw->sfw", weights["attention"], d_salience)
        d_states = np.stack([d_context[:, :hidden], d_context[::-1, hidden:]], axis=1)

        d_given, d_recalled = np.empty((2, steps, 2, 3 * hidden, windows), inputs.dtype)
        d_state = 0
        # The gates are computed again, which spares scoring from storing them.
        for step in reversed(range(steps)):
            kept, opened, recalled, proposal = gates(step, states[step])
            d_state = d_state + d_states[step]
            d_new = d_state * (1 - kept) * (1 - proposal**2)
            d_update = d_state * (states[step] - proposal) * kept * (1 - kept)
            d_reset = d_new * recalled * opened * (1 - opened)
            d_given[step] = np.concatenate([d_update, d_reset, d_new], axis=1)
            d_recalled[step] = np.concatenate(
                [d_update, d_reset, d_new * opened], axis=1
            )
            d_state = d_state * kept + weights["state"].mT @ d_recalled[step]

        gradients = {
            "input": (d_given @ both_ways).sum(axis=0),
            "state": (d_recalled @ states[:-1].mT).sum(axis=0),
            "bias": d_given.sum(axis=(0, 3))[..., None],
            "attention": np.einsum("sw,sfw->f", d_salience, in_context),
            "output": pooled @ d_logits,
            "intercept": d_logits.sum(keepdims=True),
        }
        d_inputs = d_given.mT @ weights["input"]
        return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]

    return logits, backward


class Adam:
    """The optimiser of Kingma and Ba, updating ``weights`` in place."""

    def __init__(self, weights: Weights) -> None:
        self._weights, self._steps = weights, 0
        self._means = dict.fromkeys(weights, 0.0)
        self._squares = dict.fromkeys(weights, 0.0)

    def step(self, gradients: Weights, rate: float) -> None:
        """Move every weight against its gradient."""
        self._steps += 1
        rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            self._means[name] = 0.9 * self._means[name] + 0.1 * gradient
            self._squares[name] = 0.99 * self._squares[name] + 0.01 * gradient**2
            self._weights[name] -= (
                rate * self._means[name] / (self._squares[name] ** 0.5 + 1e-6)
            )
