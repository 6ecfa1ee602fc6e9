"""A small neural network that predicts a masked symbol from its left and right context.

Context embeddings feed one hidden layer. The output is a two-level softmax over groups and their
members, so a prediction scores 2 * `NUM_GROUPS` classes instead of all `NUM_SYMBOLS`. Activations
have one column per position, and hidden unit 0 is fixed at 1 to provide the output biases.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

CONTEXT_RADIUS = 2
NUM_GROUPS = 48
NUM_SYMBOLS = NUM_GROUPS * NUM_GROUPS

_EMBEDDING, _HIDDEN = 16, 32
_LAYER_SHAPES = (
    (NUM_SYMBOLS, _EMBEDDING),
    (_HIDDEN, 2 * CONTEXT_RADIUS * _EMBEDDING),
    (NUM_GROUPS, _HIDDEN),
    (NUM_GROUPS, NUM_GROUPS, _HIDDEN),
)
_LAYER_ENDS = np.cumsum([np.prod(shape) for shape in _LAYER_SHAPES])


class _Layers(NamedTuple):
    embeddings: np.ndarray
    hidden: np.ndarray
    groups: np.ndarray
    members: np.ndarray


class _ForwardCache(NamedTuple):
    """Intermediate values of a forward pass, with positions sorted by target group."""

    order: np.ndarray
    spans: list[slice]
    inputs: np.ndarray
    hidden: np.ndarray
    group_chances: np.ndarray
    member_chances: np.ndarray


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates `parameters` in place."""

    def __init__(self, parameters: np.ndarray, learning_rate: float) -> None:
        self._parameters = parameters
        self._rate = learning_rate
        self._steps = 0
        self._mean, self._square = np.zeros((2, len(parameters)), parameters.dtype)

    def step(self, gradient: np.ndarray) -> None:
        """Apply one update step using the given gradient."""
        self._steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient**2 - self._square)
        step_size = self._rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        self._parameters -= step_size * self._mean / (np.sqrt(self._square) + 1e-5)


def init_parameters(symbol_counts: np.ndarray, seed: int) -> np.ndarray:
    """Return a flat weight vector initialised to predict the unigram distribution."""
    parameters = np.zeros(_LAYER_ENDS[-1], np.float32)
    layers = _unpack_layers(parameters)
    rng = np.random.default_rng(seed)
    layers.embeddings[:] = rng.normal(0, 0.3, layers.embeddings.shape)
    layers.hidden[:] = rng.normal(0, 0.2, layers.hidden.shape)
    counts = symbol_counts.reshape(NUM_GROUPS, NUM_GROUPS) + 0.1
    layers.groups[:, 0] = np.log(counts.sum(axis=1) / counts.sum())
    layers.members[:, :, 0] = np.log(counts / counts.sum(axis=1, keepdims=True))
    return parameters


def log_probabilities(
    parameters: np.ndarray, contexts: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return each target's log-probability given its 2 * `CONTEXT_RADIUS` context symbols."""
    cache = _forward(_unpack_layers(parameters), contexts, targets)
    (groups, members), columns = np.divmod(targets[cache.order], NUM_GROUPS), np.arange(
        len(targets)
    )
    probs = (
        cache.group_chances[groups, columns] * cache.member_chances[members, columns]
    )
    log_probs = np.empty(len(targets))
    log_probs[cache.order] = np.log(np.maximum(probs, np.finfo(np.float32).tiny))
    return log_probs


def gradient(
    parameters: np.ndarray, contexts: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Compute the gradient of the targets' mean negative log-likelihood."""
    layers = _unpack_layers(parameters)
    flat_grad = np.zeros_like(parameters)
    grads = _unpack_layers(flat_grad)
    cache = _forward(layers, contexts, targets)
    (groups, members), columns = np.divmod(targets[cache.order], NUM_GROUPS), np.arange(
        len(targets)
    )
    group_errors = cache.group_chances
    member_errors = cache.member_chances
    group_errors[groups, columns] -= 1
    member_errors[members, columns] -= 1

    grads.groups[:] = group_errors @ cache.hidden.T
    hidden_errors = layers.groups.T @ group_errors
    for group, span in enumerate(cache.spans):
        grads.members[group] = member_errors[:, span] @ cache.hidden[:, span].T
        hidden_errors[:, span] += layers.members[group].T @ member_errors[:, span]
    hidden_errors *= cache.hidden > 0
    hidden_errors[0] = 0

    grads.hidden[:] = hidden_errors @ cache.inputs
    input_errors = (layers.hidden.T @ hidden_errors).reshape(
        2 * CONTEXT_RADIUS, _EMBEDDING, -1
    )
    symbols = contexts[cache.order].T.ravel()
    for dim in range(_EMBEDDING):
        grads.embeddings[:, dim] = np.bincount(
            symbols, input_errors[:, dim].ravel(), NUM_SYMBOLS
        )
    return flat_grad / len(targets)


def _forward(
    layers: _Layers, contexts: np.ndarray, targets: np.ndarray
) -> _ForwardCache:
    groups = (targets // NUM_GROUPS).astype(np.uint8)
    order = np.argsort(groups, kind="stable")
    offsets = np.searchsorted(groups[order], np.arange(NUM_GROUPS + 1)).tolist()
    spans = [slice(start, end) for start, end in pairwise(offsets)]

    inputs = layers.embeddings.take(contexts[order], axis=0).reshape(len(targets), -1)
    hidden = np.maximum(layers.hidden @ inputs.T, 0)
    hidden[0] = 1
    member_logits = np.empty((NUM_GROUPS, len(targets)), hidden.dtype)
    for group, span in enumerate(spans):
        np.matmul(layers.members[group], hidden[:, span], out=member_logits[:, span])
    group_probs = _softmax_in_place(layers.groups @ hidden)
    member_probs = _softmax_in_place(member_logits)
    return _ForwardCache(order, spans, inputs, hidden, group_probs, member_probs)


def _softmax_in_place(logits: np.ndarray) -> np.ndarray:
    """Apply softmax to each column in place."""
    logits -= logits.max(axis=0)
    np.exp(logits, out=logits)
    logits *= 1 / logits.sum(axis=0)
    return logits


def _unpack_layers(parameters: np.ndarray) -> _Layers:
    parts = np.split(parameters, _LAYER_ENDS[:-1])
    return _Layers(*(part.reshape(shape) for part, shape in zip(parts, _LAYER_SHAPES)))
