"""A gated recurrent network over symbols (Cho and others, 2014), as the tasks of ``language_model`` run it.

The output softmax is factored by classes (Goodman, 2001): symbol ``s`` is member ``s % members`` of class
``s // members``, so a prediction scores all classes but the members of only one. Arrays have features on the
first axis and lanes, which are independent sequences, on the last.
"""

from typing import NamedTuple

import numpy as np

from milkshed.llm.texts import run_starts

END_TOKEN = 0

_TOKENS_PER_WINDOW = 1 << 13
_MIN_UPDATES = 200
_MIN_BATCH_SIZE = 4
_SCORING_BATCH_SIZE = 512


class Weights(NamedTuple):
    """The network's parameters, or their gradients. Gates are stacked as update, reset and candidate."""

    embedding: np.ndarray
    input_to_gates: np.ndarray
    state_to_gates: np.ndarray
    gate_bias: np.ndarray
    class_weights: np.ndarray
    class_bias: np.ndarray
    member_weights: np.ndarray
    member_bias: np.ndarray

    def flat(self) -> np.ndarray:
        return np.concatenate([part.ravel() for part in self])

    def like(self, flat: np.ndarray) -> "Weights":
        """Weights of the same shapes that are views of a flat array."""
        parts = np.split(flat, np.cumsum([part.size for part in self])[:-1])
        return Weights(
            *[values.reshape(part.shape) for values, part in zip(parts, self)]
        )


def init_weights(masses: np.ndarray, hidden: int, seed: int) -> Weights:
    """A network that predicts each symbol in proportion to its mass, given by class and member."""
    random, (classes, members) = np.random.default_rng(seed), masses.shape
    weights = Weights(
        embedding=random.normal(0, 0.3, (masses.size, hidden)),
        input_to_gates=random.normal(0, hidden**-0.5, (3 * hidden, hidden)),
        state_to_gates=random.normal(0, 0.5 * hidden**-0.5, (3 * hidden, hidden)),
        # Update gates start from nearly shut to wide open, so some units remember long and some follow closely.
        gate_bias=np.concatenate([np.linspace(-3, 2, hidden), np.zeros(2 * hidden)])[
            :, None
        ],
        class_weights=np.zeros((classes, hidden)),
        class_bias=np.log(masses.sum(axis=1, keepdims=True) / masses.sum()),
        member_weights=np.zeros((classes, members, hidden)),
        member_bias=np.log(masses / masses.sum(axis=1, keepdims=True))[:, :, None],
    )
    return weights.like(weights.flat().astype(np.float32))


class _GruForwardPass:
    """The network run over a window of inputs (steps by lanes). An ``END`` input clears its lane's state."""

    def __init__(self, weights: Weights, inputs: np.ndarray, state: np.ndarray):
        hidden = len(state)
        self._weights = weights
        self._inputs = inputs
        self._steps = []
        self._embedded = weights.embedding.take(inputs, axis=0)
        drives = weights.input_to_gates @ self._embedded.transpose(0, 2, 1)
        drives += weights.gate_bias
        self.states = np.empty((hidden, *inputs.shape), state.dtype)
        for step, (drive, going_on) in enumerate(
            zip(drives, (inputs != END_TOKEN).astype(state.dtype))
        ):
            before = state * going_on
            feedback = weights.state_to_gates @ before
            gates = np.tanh(0.5 * (drive[: 2 * hidden] + feedback[: 2 * hidden]))
            gates *= 0.5
            gates += 0.5
            candidate = np.tanh(
                drive[2 * hidden :] + gates[hidden:] * feedback[2 * hidden :]
            )
            self.states[:, step] = state = before + gates[:hidden] * (
                candidate - before
            )
            self._steps.append(
                (going_on, before, gates, feedback[2 * hidden :], candidate)
            )

    def backpropagate(self, by_states: np.ndarray, gradients: Weights) -> None:
        """Add up the gradients back to the window's first step, where they are cut off."""
        hidden, later = len(by_states), 0
        by_embedded = np.empty_like(self.states)
        for step, (going_on, before, gates, feedback, candidate) in reversed(
            list(enumerate(self._steps))
        ):
            by_state = by_states[:, step] + later
            by_mix = by_state * gates[:hidden]
            by_candidate = by_mix * (1 - candidate * candidate)
            by_drive = np.concatenate(
                [by_state * (candidate - before), by_candidate * feedback, by_candidate]
            )
            by_drive[: 2 * hidden] *= gates * (1 - gates)
            gradients.input_to_gates[:] += by_drive @ self._embedded[step]
            gradients.gate_bias[:, 0] += by_drive.sum(axis=1)
            by_embedded[:, step] = self._weights.input_to_gates.T @ by_drive
            by_drive[2 * hidden :] *= gates[hidden:]
            gradients.state_to_gates[:] += by_drive @ before.T
            later = (
                by_state - by_mix + self._weights.state_to_gates.T @ by_drive
            ) * going_on
        for feature, values in enumerate(by_embedded):
            by_symbol = np.bincount(
                self._inputs.ravel(), values.ravel(), len(gradients.embedding)
            )
            gradients.embedding[:, feature] += by_symbol


class _ClassFactoredSoftmax:
    """The class-factored softmax over states, for the symbols that really follow them."""

    def __init__(self, weights: Weights, states: np.ndarray, targets: np.ndarray):
        classes, members = np.divmod(
            targets.ravel().astype(np.uint16), np.uint16(weights.member_bias.shape[1])
        )
        self._weights = weights
        self._shape = states.shape
        self._order = np.argsort(classes, kind="stable")
        self._states = states.reshape(len(states), -1).take(self._order, axis=1)
        classes, members, columns = (
            classes[self._order],
            members[self._order],
            np.arange(targets.size),
        )
        firsts = run_starts(classes).tolist()
        self._groups = [
            (classes[first], slice(first, end))
            for first, end in zip(firsts, [*firsts[1:], None])
        ]

        class_scores = weights.class_weights @ self._states
        class_scores += weights.class_bias
        member_scores = np.empty(
            (weights.member_bias.shape[1], targets.size), states.dtype
        )
        for own, group in self._groups:
            unbiased = weights.member_weights[own] @ self._states[:, group]
            np.add(unbiased, weights.member_bias[own], out=member_scores[:, group])
        self._factors, log_probabilities = [], 0
        for scores, true in ((class_scores, classes), (member_scores, members)):
            scores -= scores.max(axis=0)
            cells = true.astype(np.intp) * targets.size + columns
            true_scores = scores.take(cells)
            totals = np.exp(scores, out=scores).sum(axis=0)
            log_probabilities = log_probabilities + true_scores - np.log(totals)
            self._factors.append((scores, totals, cells))
        self.log_probabilities = np.empty(targets.shape, states.dtype)
        self.log_probabilities.put(self._order, log_probabilities)

    def backpropagate(self, gradients: Weights) -> np.ndarray:
        """Add the output layer's gradients of the summed loss, and return those of the states."""
        for odds, totals, cells in self._factors:
            odds /= totals
            odds.reshape(-1)[cells] -= 1
        (by_class, *_), (by_member, *_) = self._factors
        gradients.class_weights[:] += by_class @ self._states.T
        gradients.class_bias[:, 0] += by_class.sum(axis=1)
        by_states = self._weights.class_weights.T @ by_class
        for own, group in self._groups:
            gradients.member_weights[own] += (
                by_member[:, group] @ self._states[:, group].T
            )
            gradients.member_bias[own, :, 0] += by_member[:, group].sum(axis=1)
            by_states[:, group] += (
                self._weights.member_weights[own].T @ by_member[:, group]
            )
        places = np.empty_like(self._order)
        places[self._order] = np.arange(len(places))
        return by_states.take(places, axis=1).reshape(self._shape)


def window_gradients(
    weights: Weights, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """A window's negative log-likelihood, its flat gradient, and the state in which the next window begins."""
    flat = np.zeros_like(weights.flat())
    recurrence = _GruForwardPass(weights, inputs, state)
    prediction = _ClassFactoredSoftmax(weights, recurrence.states, targets)
    recurrence.backpropagate(
        prediction.backpropagate(weights.like(flat)), weights.like(flat)
    )
    return -float(prediction.log_probabilities.sum()), flat, recurrence.states[:, -1]


def train(
    weights: Weights, symbols: np.ndarray, window: int, learning_rate: float
) -> np.ndarray:
    """The flat weights after one pass of truncated backpropagation with Adam over documents that end in ``END``.

    The symbols are cut into lanes of equal length, and the last lane is filled up from the beginning.
    """
    lanes = max(
        min(len(symbols) // (window * _MIN_UPDATES), _TOKENS_PER_WINDOW // window),
        _MIN_BATCH_SIZE,
    )
    length = -(-len(symbols) // lanes)
    inputs, targets = (
        np.resize(stream, (lanes, length)).T
        for stream in (np.roll(symbols, 1), symbols)
    )
    flat = weights.flat()
    weights, state = weights.like(flat), np.zeros(
        (weights.embedding.shape[1], lanes), flat.dtype
    )
    momentum = np.zeros_like(flat)
    scale = np.zeros_like(flat)
    # Fewer lanes give noisier gradients, which call for shorter steps.
    learning_rate *= min(1.0, lanes * window / _TOKENS_PER_WINDOW) ** 0.25
    for update, first in enumerate(range(0, length, window), start=1):
        given, following = (
            np.ascontiguousarray(part[first : first + window], np.intp)
            for part in (inputs, targets)
        )
        _, gradient, state = window_gradients(weights, given, following, state)
        momentum += 0.1 * (gradient - momentum)
        scale += 0.01 * (gradient * gradient - scale)
        flat -= (
            learning_rate
            * (1 - 0.99**update) ** 0.5
            / (1 - 0.9**update)
            * momentum
            / (np.sqrt(scale) + 1e-3)
        )
    return flat


def log_likelihoods(
    weights: Weights, symbols: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """The natural log-likelihood of each whole document that ends in ``END``; documents meet at ``offsets``.

    A lane holds whole documents and keeps its state from one window to the next. The longest lanes come first,
    so that the finished ones can be dropped from the end.
    """
    starts = offsets[run_starts(offsets[:-1] * _SCORING_BATCH_SIZE // len(symbols))]
    lengths = np.diff(starts, append=len(symbols))
    longest_first = np.argsort(-lengths, kind="stable")
    starts = starts[longest_first]
    lengths = lengths[longest_first]
    state = np.zeros((weights.embedding.shape[1], len(starts)), weights.embedding.dtype)
    each = np.empty(len(symbols), state.dtype)
    done = 0
    while lanes := int(np.count_nonzero(lengths > done)):
        steps = np.arange(
            done, min(done + max(_TOKENS_PER_WINDOW // lanes, 1), lengths[lanes // 2])
        )[:, None]
        at = starts[:lanes] + steps
        real = steps < lengths[:lanes]
        recurrence = _GruForwardPass(
            weights, symbols.take(at - 1, mode="wrap").astype(np.intp), state[:, :lanes]
        )
        each[at[real]] = _ClassFactoredSoftmax(
            weights, recurrence.states, symbols.take(at, mode="wrap")
        ).log_probabilities[real]
        state = recurrence.states[:, -1]
        done = done + len(steps)
    return np.add.reduceat(each, offsets[:-1], dtype=float)
