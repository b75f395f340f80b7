"""NumPy implementation of a bidirectional GRU with attention pooling.

The network outputs one logit per window of words (Cho et al., 2014; Yang et al., 2016). Its
input is an embedding matrix with one row per distinct word. Windows hold row indices into that
matrix, so each word is projected only once regardless of how often it occurs.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

PADDING = -1
"""Pad index for short windows. It leaves the hidden state unchanged and is masked in attention."""

Parameters = dict[str, np.ndarray]

_DIRECTIONS = (slice(None), slice(None, None, -1))
_WINDOW_BATCH_SIZE = 512


class _StepCache(NamedTuple):
    """Activations of one GRU time step, cached for backpropagation."""

    previous: np.ndarray
    update: np.ndarray
    reset: np.ndarray
    recalled: np.ndarray
    proposal: np.ndarray
    state: np.ndarray


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 * np.tanh(0.5 * values) + 0.5


def init_parameters(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Parameters:
    """Initialise random weights. For GRU weights, axis 0 is the direction and axis 1 the gate."""
    params = {
        "input": rng.normal(0, input_size**-0.5, (2, 3, input_size, hidden_size)),
        "recurrent": rng.normal(0, hidden_size**-0.5, (2, 3, hidden_size, hidden_size)),
        "bias": np.zeros((2, 3, 1, hidden_size)),
        "query": rng.normal(0, 0.1, (2, hidden_size)),
        "output": rng.normal(0, 0.1, (2, hidden_size)),
        "offset": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in params.items()}


def _project_inputs(params: Parameters, embeddings: np.ndarray) -> np.ndarray:
    """Project embeddings to gate inputs, appending a padding row that drives the gates to zero."""
    padding_row = np.full_like(params["bias"], -50)
    return np.concatenate(
        [embeddings @ params["input"] + params["bias"], padding_row], axis=2
    )


def _run_recurrence(
    params: Parameters, direction: int, projected: np.ndarray, windows: np.ndarray
) -> Iterator[_StepCache]:
    state = np.zeros((len(windows), projected.shape[-1]), projected.dtype)
    for word_ids in windows.T[_DIRECTIONS[direction]]:
        input_proj = projected[direction].take(word_ids, axis=1)
        hidden_proj = state @ params["recurrent"][direction]
        update, reset = sigmoid(input_proj[:2] + hidden_proj[:2])
        candidate = np.tanh(input_proj[2] + reset * hidden_proj[2])
        prev_state = state
        state = state + update * (candidate - state)
        yield _StepCache(prev_state, update, reset, hidden_proj[2], candidate, state)


def _stack_hidden_states(
    step_caches: Sequence[Iterator[_StepCache] | list[_StepCache]],
) -> np.ndarray:
    """Stack the hidden states into an array of shape (direction, position, window, unit)."""
    return np.array(
        [
            [step.state for step in steps][order]
            for steps, order in zip(step_caches, _DIRECTIONS)
        ]
    )


def _apply_attention(
    params: Parameters, states: np.ndarray, windows: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return per-position attention weights and outputs, and their weighted sum per window."""
    heads = np.stack([params["query"], params["output"]], axis=2)[:, None]
    scores, output = np.moveaxis((states @ heads).sum(axis=0), 2, 0)
    scores = np.where(windows.T == PADDING, -1e4, scores)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    return attention, output, (attention * output).sum(axis=0)


def predict_log_odds(
    params: Parameters, embeddings: np.ndarray, windows: np.ndarray
) -> np.ndarray:
    """Return the predicted log-odds for each window."""
    projected = _project_inputs(params, embeddings)
    pooled = []
    for batch in np.split(
        windows, range(_WINDOW_BATCH_SIZE, len(windows), _WINDOW_BATCH_SIZE)
    ):
        states = _stack_hidden_states(
            [
                _run_recurrence(params, direction, projected, batch)
                for direction in (0, 1)
            ]
        )
        pooled.append(_apply_attention(params, states, batch)[2])
    return np.concatenate(pooled) + params["offset"]


def compute_gradients(
    params: Parameters, embeddings: np.ndarray, windows: np.ndarray, label: float
) -> tuple[Parameters, np.ndarray]:
    """Return gradients of the mean log loss with respect to the parameters and the embeddings."""
    projected = _project_inputs(params, embeddings)
    step_caches = [
        list(_run_recurrence(params, direction, projected, windows))
        for direction in (0, 1)
    ]
    states = _stack_hidden_states(step_caches)
    attention, output, pooled = _apply_attention(params, states, windows)
    d_logits = (sigmoid(pooled + params["offset"]) - label) / len(windows)
    d_heads = {
        "output": d_logits * attention,
        "query": d_logits * attention * (output - pooled),
    }

    grads = {name: np.zeros_like(values) for name, values in params.items()}
    grads["offset"] += d_logits.sum()
    d_states = np.zeros_like(states)
    d_embeddings = np.zeros_like(embeddings)
    for head, d_head in d_heads.items():
        grads[head] += np.einsum("tw,dtwh->dh", d_head, states)
        d_states += d_head[None, :, :, None] * params[head][:, None, None, :]

    for direction, (steps, order) in enumerate(zip(step_caches, _DIRECTIONS)):
        d_carry, d_gates = 0, []
        transposed_weights = params["recurrent"][direction].transpose(0, 2, 1)
        for step, d_direct in zip(reversed(steps), d_states[direction, order][::-1]):
            d_state = d_direct + d_carry
            d_candidate = d_state * step.update * (1 - step.proposal**2)
            d_update = (
                d_state
                * (step.proposal - step.previous)
                * step.update
                * (1 - step.update)
            )
            d_reset = d_candidate * step.recalled * step.reset * (1 - step.reset)
            d_hidden_proj = np.array([d_update, d_reset, d_candidate * step.reset])
            grads["recurrent"][direction] += step.previous.T @ d_hidden_proj
            d_carry = d_state * (1 - step.update) + (
                d_hidden_proj @ transposed_weights
            ).sum(axis=0)
            d_gates.append([d_update, d_reset, d_candidate])
        word_ids = windows.T[order][::-1]
        is_word = word_ids != PADDING
        d_gates = np.moveaxis(np.array(d_gates), 1, 0)[:, is_word]
        grads["input"][direction] = embeddings[word_ids[is_word]].T @ d_gates
        grads["bias"][direction] = d_gates.sum(axis=1, keepdims=True)
        np.add.at(
            d_embeddings,
            word_ids[is_word],
            (d_gates @ params["input"][direction].transpose(0, 2, 1)).sum(0),
        )
    return grads, d_embeddings


class Adam:
    """Adam optimiser that updates parameters in place (Kingma and Ba, 2015)."""

    def __init__(self, params: Parameters):
        self._net, self._steps = params, 0
        self._moments = {
            name: np.zeros((2, *values.shape)) for name, values in params.items()
        }

    def step(self, grads: Parameters, learning_rate: float) -> None:
        """Apply one optimisation step using the given gradients."""
        self._steps += 1
        learning_rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, (first_moment, second_moment) in self._moments.items():
            first_moment += 0.1 * (grads[name] - first_moment)
            second_moment += 0.01 * (grads[name] ** 2 - second_moment)
            self._net[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
