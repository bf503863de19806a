"""A gated recurrent unit (GRU) network that predicts the next symbol with a class-factored softmax.

A symbol's probability is P(class) * P(symbol | class), so a prediction costs about twice the square
root of the vocabulary size. Sequences are batched, and each slot in the batch is called a *lane*.
Symbols have shape (step, lane) and activations have shape (step, unit, lane).
"""

import math
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from starstream.llm.arrays import lengths_to_offsets

# End-of-document marker. As an input, it resets the hidden state for the next document.
END_SYMBOL = 0

_SYMBOLS_PER_WINDOW = 8192
_MIN_UPDATES = 64
# Logits are in base 2 because exp2 is cheaper than exp.
_BITS_PER_NAT = math.log2(math.e)
# For logits up to this magnitude, the exponentials and their sums fit in float32.
_MAX_SAFE_LOGIT = 100


class Weights(NamedTuple):
    """GRU weights. Gate rows are ordered update, reset, candidate; output rows end with a bias."""

    embedding: np.ndarray
    input_gates: np.ndarray
    state_gates: np.ndarray
    gate_bias: np.ndarray
    classes: np.ndarray
    members: np.ndarray

    def flat(self) -> np.ndarray:
        return np.concatenate([param.ravel() for param in self])

    def view(self, flat: np.ndarray) -> "Weights":
        """Return weights with the same shapes as these, as views into ``flat``."""
        parts = np.split(flat, np.cumsum([param.size for param in self[:-1]]))
        return self._make(new.reshape(old.shape) for new, old in zip(parts, self))


class _ForwardCache(NamedTuple):
    """Activations from a window's forward pass, cached for the backward pass.

    ``embedded`` has a trailing 1 for the bias. ``recalled`` is the candidate's recurrent input
    after applying the reset gate.
    """

    embedded: np.ndarray
    before: np.ndarray
    recalled: np.ndarray
    gates: np.ndarray
    after: np.ndarray


def init_weights(frequencies: np.ndarray, units: int, seed: int) -> Weights:
    """Initialise weights to predict the unigram ``frequencies``, of shape (class, member)."""
    rng = np.random.default_rng(seed)

    def init_output_layer(counts: np.ndarray) -> np.ndarray:
        bias = np.log(counts / counts.sum(axis=-1, keepdims=True))
        return np.concatenate(
            [np.zeros((*counts.shape, units)), bias[..., None]], axis=-1
        )

    weights = Weights(
        embedding=rng.normal(0, 0.1, (frequencies.size, units)),
        input_gates=rng.normal(0, units**-0.5, (3 * units, units)),
        state_gates=rng.normal(0, units**-0.5, (3 * units, units)),
        # Spread the update gate biases so the units cover both short and long time scales.
        gate_bias=np.append(np.linspace(-1, 3, units), np.zeros(2 * units))[:, None],
        classes=init_output_layer(frequencies.sum(axis=1)),
        members=init_output_layer(frequencies),
    )
    return weights.view(weights.flat().astype(np.float32))


def _zero_state(weights: Weights, n_lanes: int) -> np.ndarray:
    return np.zeros((weights.state_gates.shape[1], n_lanes), weights.state_gates.dtype)


def _forward_pass(
    weights: Weights, inputs: np.ndarray, state: np.ndarray
) -> _ForwardCache:
    units = len(state)
    half = np.array(0.5, state.dtype)
    # sigmoid(x) = (tanh(x / 2) + 1) / 2; the inner division is folded into the weights.
    scale = np.repeat(np.array([0.5, 0.5, 1], state.dtype), units)[:, None]
    ones = np.ones_like(weights.embedding[:, :1])
    embedded = np.hstack([weights.embedding, ones]).take(inputs, axis=0)
    input_gates = scale * np.hstack([weights.input_gates, weights.gate_bias])
    state_gates = scale * weights.state_gates
    gates = input_gates @ embedded.transpose(0, 2, 1)

    prev_states, reset_terms, next_states = np.empty(
        (3, len(inputs), *state.shape), state.dtype
    )
    recurrent = np.empty_like(gates[0])
    recurrent_gates = recurrent[: 2 * units]
    recurrent_candidate = recurrent[2 * units :]
    for step, carry_mask in enumerate((inputs != END_SYMBOL).astype(state.dtype)):
        sigmoid_gates = gates[step, : 2 * units]
        candidate = gates[step, 2 * units :]
        state = np.multiply(state, carry_mask, out=prev_states[step])
        np.dot(state_gates, state, out=recurrent)
        sigmoid_gates += recurrent_gates
        np.tanh(sigmoid_gates, out=sigmoid_gates)
        sigmoid_gates *= half
        sigmoid_gates += half
        candidate += np.multiply(
            sigmoid_gates[units:], recurrent_candidate, out=reset_terms[step]
        )
        np.tanh(candidate, out=candidate)
        state = np.subtract(state, candidate, out=next_states[step])
        state *= sigmoid_gates[:units]
        state += candidate
    return _ForwardCache(embedded, prev_states, reset_terms, gates, next_states)


class _Softmax:
    """In-place, column-wise softmax of ``logits``, with each column's target row in ``chosen``.

    Hidden states lie in [-1, 1], so ``layer_weights`` gives a bound on the logits. The column
    maximum is subtracted only if that bound allows an overflow.
    """

    def __init__(
        self, logits: np.ndarray, chosen: np.ndarray, layer_weights: np.ndarray
    ):
        self._chosen = chosen.astype(np.intp) * len(chosen) + np.arange(len(chosen))
        if np.einsum("...i->...", np.abs(layer_weights)).max() > _MAX_SAFE_LOGIT:
            logits -= logits.max(axis=0)
        target_logits = logits.take(self._chosen)
        self._odds = np.exp2(logits, out=logits)
        self._totals = np.ones(len(logits), logits.dtype) @ self._odds
        self.log_probabilities = target_logits / _BITS_PER_NAT - np.log(self._totals)

    def into_errors(self) -> np.ndarray:
        """Overwrite the unnormalised probabilities with the cross-entropy gradient and return it."""
        self._odds *= 1 / self._totals
        self._odds.ravel()[self._chosen] -= 1
        return self._odds


class _OutputLayer:
    """The class-factored output layer for one window, with targets sorted by class."""

    def __init__(self, weights: Weights, states: np.ndarray, targets: np.ndarray):
        n_classes, class_size, n_features = weights.members.shape
        self._weights = weights
        self._shape = targets.shape
        order = np.argsort(targets.ravel(), kind="stable")
        self._places = np.empty_like(order)
        self._places[order] = np.arange(len(order))
        classes, members = np.divmod(targets.ravel()[order], class_size)
        bounds = lengths_to_offsets(np.bincount(classes, minlength=n_classes)).tolist()
        self._rows = {
            c: slice(bounds[c], bounds[c + 1]) for c in np.flatnonzero(np.diff(bounds))
        }

        features = np.ones((*targets.shape, n_features), states.dtype)
        features[..., :-1] = states.transpose(0, 2, 1)
        self._features = features.reshape(-1, n_features).take(order, axis=0)
        logits = np.empty((class_size, len(order)), states.dtype)
        w_classes = weights.classes * _BITS_PER_NAT
        w_members = weights.members * _BITS_PER_NAT
        for class_id, rows in self._rows.items():
            np.matmul(w_members[class_id], self._features[rows].T, out=logits[:, rows])
        self._member = _Softmax(logits, members, w_members)
        self._class = _Softmax(w_classes @ self._features.T, classes, w_classes)

    def log_probabilities(self) -> np.ndarray:
        log_probs = self._class.log_probabilities + self._member.log_probabilities
        return log_probs[self._places].reshape(self._shape)

    def gradients(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return summed-loss gradients for the states, class and member weights. Call only once."""
        class_errors = self._class.into_errors()
        member_errors = self._member.into_errors()
        d_members = np.zeros_like(self._weights.members)
        d_features = class_errors.T @ self._weights.classes
        for class_id, rows in self._rows.items():
            np.matmul(
                member_errors[:, rows], self._features[rows], out=d_members[class_id]
            )
            d_features[rows] += (
                member_errors[:, rows].T @ self._weights.members[class_id]
            )
        d_states = d_features.take(self._places, axis=0).reshape(*self._shape, -1)[
            ..., :-1
        ]
        return d_states.transpose(0, 2, 1), class_errors @ self._features, d_members


def window_gradient(
    weights: Weights, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Return the summed-loss gradient, truncated at the window start, and the final state."""
    units = len(state)
    cache = _forward_pass(weights, inputs, state)
    d_states, d_classes, d_members = _OutputLayer(
        weights, cache.after, targets
    ).gradients()

    d_gates = np.empty_like(cache.gates)
    d_state_gates = np.zeros_like(weights.state_gates)
    carry_mask = (inputs != END_SYMBOL).astype(state.dtype)
    d_hidden = np.zeros_like(state)
    for step in reversed(range(len(inputs))):
        d_hidden += d_states[step]
        update, reset, candidate = cache.gates[step].reshape(3, units, -1)
        d_update, d_reset, d_candidate = d_gates[step].reshape(3, units, -1)
        d_candidate_out = d_hidden * (1 - update)
        np.multiply(d_candidate_out, 1 - candidate * candidate, out=d_candidate)
        np.multiply(d_candidate_out, cache.after[step] - candidate, out=d_update)
        d_recurrent_candidate = d_candidate * reset
        np.multiply(
            d_candidate - d_recurrent_candidate, cache.recalled[step], out=d_reset
        )
        d_recurrent = np.concatenate([d_update, d_reset, d_recurrent_candidate])
        d_state_gates += d_recurrent @ cache.before[step].T
        d_hidden = (
            d_hidden * update + weights.state_gates.T @ d_recurrent
        ) * carry_mask[step]

    d_embedded = (weights.input_gates.T @ d_gates).transpose(1, 0, 2).reshape(units, -1)
    input_ids = inputs.ravel().astype(np.intp)
    d_embedding = [
        np.bincount(input_ids, d_unit, len(weights.embedding)) for d_unit in d_embedded
    ]
    d_input_gates = (d_gates @ cache.embedded).sum(axis=0)
    gradient = Weights(
        embedding=np.array(d_embedding, state.dtype).T,
        input_gates=d_input_gates[:, :-1],
        state_gates=d_state_gates,
        gate_bias=d_input_gates[:, -1:],
        classes=d_classes,
        members=d_members,
    )
    return gradient, cache.after[-1]


def train(
    initial: Weights, streams: Iterable[np.ndarray], steps: int, rate: float
) -> Weights:
    """Train for one epoch on streams of whole documents, using Adam and truncated backpropagation.

    Each stream is split into lanes and processed in windows of ``steps``. The hidden state carries
    across windows, but gradients do not. The last lane is padded by wrapping around the stream.
    """
    params = initial.flat()
    weights = initial.view(params)
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    n_updates = 0
    for stream in streams:
        n_lanes = max(1, min(len(stream) // _MIN_UPDATES, _SYMBOLS_PER_WINDOW) // steps)
        shape = n_lanes, -(-len(stream) // n_lanes)
        inputs, targets = (
            np.resize(symbols, shape).T for symbols in (np.roll(stream, 1), stream)
        )
        state = _zero_state(weights, n_lanes)
        for start in range(0, len(inputs), steps):
            window = slice(start, start + steps)
            gradient, state = window_gradient(
                weights, inputs[window], targets[window], state
            )
            gradient = gradient.flat() / (n_lanes * steps)
            n_updates += 1
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient + 1e-12 - second_moment)
            step_size = rate * (1 - 0.99**n_updates) ** 0.5 / (1 - 0.9**n_updates)
            params -= step_size * first_moment / np.sqrt(second_moment)
    return weights


def log_likelihoods(
    weights: Weights, symbols: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the natural log probability of each document, including its ``END_SYMBOL``.

    Each document gets one lane, whose hidden state carries across windows. Lanes are dropped as
    their documents end, and the window length grows to compensate.
    """
    order = np.argsort(-np.diff(offsets), kind="stable")
    starts = offsets[order]
    lengths = np.diff(offsets)[order]
    inputs = np.roll(symbols, 1)
    totals = np.zeros(len(order))
    state = _zero_state(weights, len(order))
    window_start = 0
    while n_lanes := np.count_nonzero(lengths > window_start):
        window_end = min(
            window_start + max(1, _SYMBOLS_PER_WINDOW // n_lanes), lengths[0]
        )
        steps = np.arange(window_start, window_end)[:, None]
        indices = np.minimum(starts[:n_lanes] + steps, len(symbols) - 1)
        states = _forward_pass(weights, inputs[indices], state[:, :n_lanes]).after
        scores = _OutputLayer(weights, states, symbols[indices]).log_probabilities()
        totals[order[:n_lanes]] += (scores * (steps < lengths[:n_lanes])).sum(
            axis=0, dtype=np.float64
        )
        state, window_start = states[-1], window_end
    return totals
