"""A gated recurrent language model in numpy, over word counts of the whole corpus.

The output has up to 64 classes of 64 symbols, as many as the corpus has frequent words: the end of a text, the
most frequent words, and 80 buckets of the other words by how often they occur and how they end. A word's
probability is that of its class, times that of its symbol in the class, times its share of the bucket.
Both factors are softmaxes of the state, at a small part of the cost of one over all symbols.

Texts are scored whole. Many texts run side by side in lanes, window after window, and each lane carries
its state from one window to the next; a new text starts from an empty state.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

ENDINGS = 16
BANDS = np.array([1, 2, 8, 64])  # how often a word of each bucket occurs at least, after those that never do
BUCKETS = (len(BANDS) + 1) * ENDINGS
WIDTHS = (16, 32, 64)  # classes, and symbols in each
WINDOW = 64
PIECE = 1024
STEPS = 50  # changes of the weights in one pass, as far as lanes allow
ROWS = 2048  # tokens of one class that are scored at a time, so that their chances stay in the processor's cache


def bucket(counts: np.ndarray, endings: np.ndarray) -> np.ndarray:
    """The bucket of words that have no symbol to themselves. endings: a number below 16 for each."""
    return np.searchsorted(BANDS, counts, "right") * ENDINGS + endings


def sigmoid(x: np.ndarray) -> np.ndarray:
    x = np.exp(-x)
    x += 1
    return np.reciprocal(x, out=x)


@dataclass
class Model:
    """into: symbols x 3 states; across: state x 3 states; classes and members: the two softmaxes.

    The last 80 symbols are the buckets.
    """

    into: np.ndarray
    across: np.ndarray
    classes: np.ndarray
    class_bias: np.ndarray
    members: np.ndarray
    member_bias: np.ndarray

    @classmethod
    def new(cls, shares: np.ndarray, states: int = 24, seed: int = 3) -> Model:
        """A model that knows only how often each symbol occurs."""
        width = int(len(shares) ** 0.5)
        draw = lambda *shape: (np.random.default_rng(seed + len(shape) + shape[-1]).standard_normal(shape) * 0.1).astype(np.float32)
        shares = shares.reshape(width, width) + 0.1
        biases = np.log(shares.sum(axis=1) / shares.sum()), np.log(shares / shares.sum(axis=1, keepdims=True))
        class_bias, member_bias = (x.astype(np.float32) for x in biases)
        return cls(draw(width * width, 3 * states), draw(states, 3 * states), draw(states, width), class_bias, draw(width, states, width), member_bias)

    @property
    def width(self) -> int:
        return len(self.class_bias)

    def step(self, symbols: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        """One token for each lane: the new state, and the gates and candidate that made it."""
        n = state.shape[1]
        given, carried = np.take(self.into, symbols, axis=0), state @ self.across
        gates = sigmoid((given + carried)[:, : 2 * n])
        reset, keep = gates[:, :n], gates[:, n:]
        candidate = np.tanh(given[:, 2 * n :] + reset * carried[:, 2 * n :])
        return candidate + keep * (state - candidate), reset, keep, candidate, carried[:, 2 * n :]

    def both(self) -> tuple[np.ndarray, np.ndarray]:
        """Weights and biases of both softmaxes side by side, for each class: of all classes, then of its own symbols.

        No state is above 1, so with weights held to a sum of 60 even a diverging model stays within the range of floats.
        """
        classes, class_bias = np.broadcast_to(self.classes, self.members.shape), np.broadcast_to(self.class_bias, self.member_bias.shape)
        weights = np.concatenate([classes, self.members], axis=2)
        weights *= 60 / np.maximum(np.abs(weights).sum(axis=1, keepdims=True), 60)
        return weights, np.minimum(np.concatenate([class_bias, self.member_bias], axis=1), 20)

    def log_probabilities(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Natural logarithms of the chance of each symbol after each state."""
        order, parts = by_class(symbols, self.width)
        states, member, sorted_out = states[order], symbols[order] % self.width, np.empty(len(symbols), states.dtype)
        weights, biases = self.both()
        for g, a, b in parts:
            x, sums = exponentials(states[a:b] @ weights[g], biases[g])
            sorted_out[a:b] = x[:, 0, g] / sums[:, 0] * x[np.arange(b - a), 1, member[a:b]] / sums[:, 1]
        out = np.empty_like(sorted_out)
        out[order] = np.log(sorted_out + 1e-30)
        return out


def exponentials(x: np.ndarray, bias: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of x + bias, for both softmaxes, and their sums."""
    x += bias
    x = np.exp(x, out=x).reshape(2 * len(x), -1)
    return x.reshape(-1, 2, x.shape[1]), (x @ np.ones(x.shape[1], x.dtype)).reshape(-1, 2)


def by_class(symbols: np.ndarray, width: int) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """The order that puts symbols of a class together, and the stretches of each class in it: class, begin, end."""
    group = (symbols // width).astype(np.uint8)
    order = np.argsort(group, kind="stable")
    cuts = np.searchsorted(group[order], np.arange(width + 1)).tolist()
    return order, [(g, i, min(i + ROWS, b)) for g, (a, b) in enumerate(pairwise(cuts)) for i in range(a, b, ROWS)]


def lanes(sizes: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, int, int]:
    """Deal texts to lanes of about equal length: each text's lane and first step, and both totals."""
    width = int(max(1, min(most, sizes.sum() // max(1, sizes.max()))))
    lane, first, open_ = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64), [(0, i) for i in range(width)]
    for i in np.argsort(-sizes, kind="stable").tolist():
        used, at = open_[0]
        lane[i], first[i] = at, used
        heapq.heapreplace(open_, (used + int(sizes[i]), at))
    return lane, first, width, max(x[0] for x in open_)


def lay_out(symbols: np.ndarray, sizes: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols by step and lane, -1 where a lane has ended; where texts begin; each token's place."""
    lane, first, width, steps = lanes(sizes, most)
    within = np.arange(len(symbols)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    places = (np.repeat(first, sizes) + within) * width + np.repeat(lane, sizes)
    grid, begins = np.full(steps * width, -1, np.int16), np.zeros(steps * width, bool)
    grid[places] = symbols
    begins[first * width + lane] = True
    return grid.reshape(steps, width), begins.reshape(steps, width), places


def score(model: Model, symbols: np.ndarray, sizes: np.ndarray, most: int = 512) -> np.ndarray:
    """Log probability of every token, given all tokens before it in its text. Symbol 0 ends a text."""
    grid, begins, places = lay_out(symbols, sizes, most)
    out = np.zeros(grid.shape, np.float32)
    state, last = np.zeros((grid.shape[1], model.across.shape[0]), np.float32), np.zeros(grid.shape[1], np.int64)
    for at in range(0, len(grid), WINDOW):
        window, new, states = grid[at : at + WINDOW], begins[at : at + WINDOW], []
        for now, fresh in zip(window, new):
            if fresh.any():
                state[fresh], last[fresh] = 0, 0
            state = model.step(last, state)[0]
            states.append(state)
            last = np.maximum(now, 0)
        used = window >= 0
        out[at : at + WINDOW][used] = model.log_probabilities(np.stack(states)[used], window[used].astype(np.int64))
    return out.ravel()[places]


def gradients(model: Model, inputs: np.ndarray, begins: np.ndarray, targets: np.ndarray, state: np.ndarray) -> tuple[list, np.ndarray]:
    """Gradients of the mean loss over one window, back to its first step, and the last state.

    Of `into`, only the rows of symbols that occur are returned, with those symbols.
    """
    n, trail, states = state.shape[1], [], []
    for now, fresh in zip(inputs, begins):
        before = np.where(fresh[:, None], 0, state).astype(state.dtype)
        state, *gates = model.step(now, before)
        trail.append((before, *gates))
        states.append(state)
    used = targets >= 0
    wanted = targets[used]
    order, parts = by_class(wanted, model.width)
    h, member, scale = np.stack(states)[used][order], wanted[order] % model.width, 1 / max(1, len(wanted))
    weights, biases = model.both()
    by_weight, by_bias, back_to_h, w = np.zeros_like(weights), np.zeros_like(biases), np.empty_like(h), model.width
    for g, a, b in parts:
        x, sums = exponentials(h[a:b] @ weights[g], biases[g])
        x *= (scale / sums)[:, :, None]
        x[:, 0, g] -= scale
        x[np.arange(b - a), 1, member[a:b]] -= scale
        x = x.reshape(b - a, -1)
        by_weight[g] += h[a:b].T @ x
        by_bias[g] += np.ones(b - a, x.dtype) @ x
        back_to_h[a:b] = x @ weights[g].T
    from_output = np.zeros((*targets.shape, n), state.dtype)
    from_output.reshape(-1, n)[np.flatnonzero(used)[order]] = back_to_h
    across, back, given = np.zeros_like(model.across), np.zeros_like(state), np.empty((3 * n, *inputs.shape), state.dtype)
    through = np.empty((inputs.shape[1], 3 * n), state.dtype)
    for t in reversed(range(len(inputs))):
        before, reset, keep, candidate, carried = trail[t]
        total = from_output[t] + back
        d_candidate = total * (1 - keep) * (1 - candidate * candidate)
        np.multiply(d_candidate * carried, reset * (1 - reset), out=through[:, :n])
        np.multiply(total * (before - candidate), keep * (1 - keep), out=through[:, n : 2 * n])
        np.multiply(d_candidate, reset, out=through[:, 2 * n :])
        given[: 2 * n, t], given[2 * n :, t] = through[:, : 2 * n].T, d_candidate.T
        across += before.T @ through
        back = total * keep + through @ model.across.T
        if begins[t].any():
            back[begins[t]] = 0
    flat = inputs.ravel()
    rows = np.flatnonzero(np.bincount(flat))
    into = np.stack([np.bincount(flat, x)[rows] for x in given.reshape(3 * n, -1)], axis=1).astype(state.dtype)
    return [(rows, into), across, by_weight[:, :, :w].sum(axis=0), by_bias[:, :w].sum(axis=0), by_weight[:, :, w:].copy(), by_bias[:, w:]], state


def pieces(sizes: np.ndarray) -> np.ndarray:
    """Sizes of the pieces of all texts, of which the last of a text may be shorter."""
    n = -(-sizes // PIECE)
    out = np.full(n.sum(), PIECE)
    out[np.cumsum(n) - 1] = sizes - (n - 1) * PIECE
    return out


def improve(model: Model, symbols: np.ndarray, sizes: np.ndarray, rate: float) -> Model:
    """One pass of truncated backpropagation through time: windows carry the state on, but not the gradient.

    Texts are learned in pieces, so that one long text doesn't leave most lanes idle. A piece knows the token before it.
    The more there is to learn, the more lanes run side by side, so that each step rests on more text.
    """
    length = WINDOW // 2
    grid, begins, places = lay_out(symbols, pieces(sizes), min(max(32, len(symbols) // (STEPS * length)), 512))
    inputs = np.zeros(grid.shape, np.int64)
    inputs.ravel()[places[1:]] = symbols[:-1]  # a text's first token follows the end of another, as in scoring
    model = Model(*(x.copy() for x in vars(model).values()))
    weights = list(vars(model).values())
    means, squares = ([np.zeros_like(x) for x in weights] for _ in range(2))
    state = np.zeros((grid.shape[1], len(model.across)), np.float32)
    for step, at in enumerate(range(0, len(grid), length), 1):
        part = slice(at, at + length)
        ((rows, into), *grads), state = gradients(model, inputs[part], begins[part], grid[part].astype(np.int64), state)
        for w, g, m, v, own in zip(weights, [into, *grads], means, squares, [rows, *[slice(None)] * len(grads)]):
            mean, square = 0.9 * m[own] + 0.1 * g, 0.99 * v[own] + 0.01 * (g * g)
            w[own] -= rate / (1 - 0.9**step) * mean / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
            m[own], v[own] = mean, square
    return model


def uses(model: Model, symbols: np.ndarray) -> list[np.ndarray]:
    """How many tokens each part of the weights was fitted on: a symbol's row, a class, or all."""
    times = np.bincount(symbols, minlength=model.width**2).astype(np.float32)
    classes, total = times.reshape(model.width, -1).sum(axis=1), times.sum(keepdims=True)
    return [times[:, None], total, total, total, classes[:, None, None], classes[:, None]]
