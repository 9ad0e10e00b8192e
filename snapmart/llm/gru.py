"""A small gated recurrent language model over words in classes, in numpy.

The model reads each token's class and word, and predicts the class of the next
token and then its word among those of the class.  A token is the number
``class * width + place``, where each class has ``width`` places for words.
Classes below ``GROUPED`` hold a single word, at place 0.  Training uses truncated backpropagation: windows of ``STEPS`` tokens in many lanes at
once, with each lane's state carried from window to window.
"""

from __future__ import annotations

import math

import numpy as np

CLASSES = 128
GROUPED = 64  # the first class of several words
HIDDEN = 16
STEPS = 16
LANES = 1024
BLOCK = 1024
END = 0  # class of the token that ends a document; it also opens the next

Weights = dict[str, np.ndarray]


def fresh(classes: int = CLASSES, width: int = 1, seed: int = 7) -> Weights:
    rng = np.random.default_rng(seed)
    places = (classes - GROUPED) * width
    shapes = {"read": (classes, 3 * HIDDEN), "carry": (HIDDEN, 3 * HIDDEN), "say": (HIDDEN, classes)}
    weights = {k: rng.normal(0, 0.2, s).astype(np.float32) for k, s in shapes.items()}
    # Words of a class start alike: what sets them apart is learned.
    none = {"bias": (1, classes), "read_word": (places, 3 * HIDDEN), "say_word": (HIDDEN, places),
            "bias_word": (1, places)}
    return weights | {k: np.zeros(s, np.float32) for k, s in none.items()}


def to_vector(weights: Weights) -> np.ndarray:
    return np.concatenate([w.ravel() for w in weights.values()])


def from_vector(vector: np.ndarray, like: Weights) -> Weights:
    """Weights of the same shapes as ``like``."""
    parts = np.split(np.asarray(vector, np.float32), np.cumsum([w.size for w in like.values()])[:-1])
    return {k: p.reshape(w.shape) for (k, w), p in zip(like.items(), parts, strict=True)}


def _width(w: Weights) -> int:
    return w["say_word"].shape[1] // (w["say"].shape[1] - GROUPED)


def _read(w: Weights, seen: np.ndarray) -> np.ndarray:
    """What each token puts into the gates and the candidate."""
    width = _width(w)
    flat = seen.ravel()
    put, place = w["read"].take(flat // width, axis=0), flat - GROUPED * width
    at = np.flatnonzero(place >= 0)
    put[at] += w["read_word"].take(place[at], axis=0)
    return put.reshape(*seen.shape, -1)


def _shifted(w: Weights, say: str, bias: str) -> np.ndarray:
    """The biases, lowered so that ``exp`` of a score stays finite: states lie within -1 and 1."""
    most = (np.abs(w[say]).sum(axis=0) + np.abs(w[bias][0])).max()
    return w[bias][0] - np.float32(max(most - 80, 0))


def _row_sums(x: np.ndarray) -> np.ndarray:
    return x @ np.ones(x.shape[1], x.dtype)


def _column_sums(x: np.ndarray) -> np.ndarray:
    return np.ones(len(x), x.dtype) @ x


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def _step(w: Weights, put: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
    """One token in every lane: gates, candidate, what the reset gate scales, and the new state."""
    kept = state @ w["carry"]
    gates = _sigmoid(put[:, :2 * HIDDEN] + kept[:, :2 * HIDDEN])
    reset, stay = gates[:, :HIDDEN], gates[:, HIDDEN:]
    new = np.tanh(put[:, 2 * HIDDEN:] + reset * kept[:, 2 * HIDDEN:])
    return gates, new, kept[:, 2 * HIDDEN:], new + stay * (state - new)


def _classes(w: Weights, states: np.ndarray, target: np.ndarray,
             grad: Weights | None = None) -> tuple[np.ndarray, np.ndarray | None]:
    """Each target's log probability of its class, and the gradient of its state.

    With ``grad``, gradients of the mean loss over all targets are added there.
    Blocks of ``BLOCK`` targets keep the scores of all classes in the processor's cache.
    """
    bias, n = _shifted(w, "say", "bias"), len(target)
    log_p, d_states = np.empty(n, states.dtype), None if grad is None else np.empty_like(states)
    for a in range(0, n, BLOCK):
        inputs, own = states[a:a + BLOCK], target[a:a + BLOCK]
        logits, rows = inputs @ w["say"], np.arange(len(own))
        logits += bias
        chosen = logits[rows, own]
        np.exp(logits, out=logits)
        total = _row_sums(logits)
        log_p[a:a + BLOCK] = chosen - np.log(total)
        if grad is not None:
            logits *= (1 / (total * n))[:, None]
            logits[rows, own] -= 1 / n
            grad["say"] += inputs.T @ logits
            grad["bias"][0] += _column_sums(logits)
            d_states[a:a + BLOCK] = logits @ w["say"].T
    return log_p, d_states


def _words(w: Weights, states: np.ndarray, target: np.ndarray,
           grad: Weights | None = None) -> tuple[np.ndarray, np.ndarray | None]:
    """Each target's log probability within its class, and the gradient of its state.

    With ``grad``, gradients of the mean loss over all targets are put there.
    """
    width, n = _width(w), len(target)
    log_p, d_states = np.zeros(n, states.dtype), None if grad is None else np.zeros_like(states)
    place = target - GROUPED * width
    at = np.flatnonzero(place >= 0)
    at = at[np.argsort(place[at] // width, kind="stable")]
    group, own = np.divmod(place[at], width)
    heads = np.flatnonzero(np.diff(group, prepend=-1))
    inputs, bias = states.take(at, axis=0), _shifted(w, "say_word", "bias_word")
    by_group, d_inputs = np.zeros(len(at), states.dtype), np.empty_like(inputs)
    ends = np.append(heads, len(at))[1:]
    for a, b in zip(heads.tolist(), ends.tolist(), strict=True):
        part = slice(group[a] * width, (group[a] + 1) * width)
        logits = inputs[a:b] @ w["say_word"][:, part]
        logits += bias[part]
        rows = np.arange(b - a)
        chosen = logits[rows, own[a:b]]
        np.exp(logits, out=logits)
        total = _row_sums(logits)
        by_group[a:b] = chosen - np.log(total)
        if grad is not None:
            logits *= (1 / (total * n))[:, None]
            logits[rows, own[a:b]] -= 1 / n
            grad["say_word"][:, part] = inputs[a:b].T @ logits
            grad["bias_word"][0, part] = _column_sums(logits)
            d_inputs[a:b] = logits @ w["say_word"][:, part].T
    log_p[at] = by_group
    if grad is not None:
        d_states[at] = d_inputs
    return log_p, d_states


def gradients(w: Weights, seen: np.ndarray, next_: np.ndarray,
              state: np.ndarray) -> tuple[Weights, np.ndarray, float]:
    """Gradients of a window's mean loss, the state after it, and the loss.

    ``seen`` and ``next_`` are (steps, lanes) tokens.  A lane's state starts
    anew where it has just read an end token.
    """
    steps, lanes = seen.shape
    width, put, tape = _width(w), _read(w, seen), []
    for t in range(steps):
        state = np.where((seen[t] == END)[:, None], np.float32(0), state)
        tape.append((state, *_step(w, put[t], state)))
        state = tape[-1][-1]
    states = np.concatenate([x[-1] for x in tape])
    target, n = next_.ravel(), steps * lanes
    grad = {k: np.zeros_like(w[k]) for k in ("read", "read_word", "say", "bias", "say_word", "bias_word")}
    within, d_within = _words(w, states, target, grad)
    log_p, d_states = _classes(w, states, target // width, grad)
    loss = -float((log_p + within).mean())
    d_states = (d_states + d_within).reshape(steps, lanes, HIDDEN)
    carry, d_in = np.zeros_like(w["carry"]), np.empty((steps, lanes, 3 * HIDDEN), np.float32)
    d_state = np.zeros((lanes, HIDDEN), np.float32)
    for t in range(steps - 1, -1, -1):
        before, gates, new, scaled, _ = tape[t]
        reset, stay = gates[:, :HIDDEN], gates[:, HIDDEN:]
        d_state = d_state + d_states[t]
        d_new = d_state * (1 - stay) * (1 - new * new)
        d_gates = np.concatenate([d_new * scaled, d_state * (before - new)], axis=1) * gates * (1 - gates)
        d_kept = np.concatenate([d_gates, d_new * reset], axis=1)
        d_in[t] = np.concatenate([d_gates, d_new], axis=1)
        carry += before.T @ d_kept
        d_state = d_state * stay + d_kept @ w["carry"].T
        d_state[seen[t] == END] = 0
    order = np.argsort(seen.ravel(), kind="stable")
    sorted_ = seen.ravel()[order]
    heads = np.flatnonzero(np.diff(sorted_, prepend=-1))
    by_token, tokens = np.add.reduceat(d_in.reshape(n, -1).take(order, axis=0), heads), sorted_[heads]
    place = tokens - GROUPED * width
    grad["read_word"][place[place >= 0]] = by_token[place >= 0]
    heads = np.flatnonzero(np.diff(tokens // width, prepend=-1))
    grad["read"][tokens[heads] // width] = np.add.reduceat(by_token, heads)
    grad["carry"] = carry
    return grad, state, loss


class Trainer:
    """Fits weights to streams of tokens, with Adam steps."""

    def __init__(self, weights: Weights, rate: float):
        self.w = {k: v.copy() for k, v in weights.items()}
        self.rate, self.updates, self.losses = rate, 0, []
        self.mean = {k: np.zeros_like(v) for k, v in weights.items()}
        self.square = {k: np.zeros_like(v) for k, v in weights.items()}

    def learn(self, tokens: np.ndarray) -> None:
        """One pass over documents laid end to end, each closed by an end token."""
        tokens = np.concatenate([[END], tokens])
        lanes = int(min(LANES, max((len(tokens) - 1) // STEPS, 1)))
        length = (len(tokens) - 1) // lanes
        if not length:
            return
        at = np.arange(lanes) * length
        state = np.zeros((lanes, HIDDEN), np.float32)
        for t in range(0, length, STEPS):
            index = at + np.arange(t, min(t + STEPS, length))[:, None]
            grad, state, loss = gradients(self.w, tokens[index], tokens[index + 1], state)
            self.losses.append(loss)
            self._update(grad)

    def _update(self, grad: Weights) -> None:
        self.updates += 1
        rate = self.rate * math.sqrt(1 - 0.99 ** self.updates) / (1 - 0.9 ** self.updates)
        for k, g in grad.items():
            # Few of all words are read in a window; the others stay as they are.
            at = np.flatnonzero(g.any(axis=1)) if k == "read_word" else slice(None)
            mean = self.mean[k][at] + 0.1 * (g[at] - self.mean[k][at])
            square = self.square[k][at] + 0.01 * (g[at] * g[at] - self.square[k][at])
            self.mean[k][at], self.square[k][at] = mean, square
            self.w[k][at] -= (rate * mean / (np.sqrt(square) + 1e-6)).astype(np.float32)


def score(w: Weights, tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Natural log probability of each document's tokens; documents run side by side.

    ``bounds[i]:bounds[i + 1]`` are the tokens of document ``i``, at least its
    end token.  The state is carried through the whole document.
    """
    size, width = np.diff(bounds), _width(w)
    put = _read(w, np.arange(w["say"].shape[1] * width))
    order = np.argsort(-size, kind="stable")
    start, size = bounds[:-1][order], size[order]
    total = np.zeros(len(order))
    state, seen = np.zeros((len(order), HIDDEN), np.float32), np.full(len(order), END)
    running = np.searchsorted(-size, -np.arange(size[0] if len(size) else 0), side="left")
    states: list[np.ndarray] = []
    told: list[np.ndarray] = []
    held = 0
    for t, m in enumerate(running):
        state = _step(w, put[seen[:m]], state[:m])[-1]
        seen = tokens[start[:m] + t]
        states.append(state)
        told.append(seen)
        held += m
        if held >= 32768 or t == len(running) - 1:
            reached, target = np.concatenate(states), np.concatenate(told)
            log_p = _classes(w, reached, target // width)[0] + _words(w, reached, target)[0]
            at = 0
            for part in told:
                total[:len(part)] += log_p[at:at + len(part)]
                at += len(part)
            states, told, held = [], [], 0
    out = np.empty(len(order))
    out[order] = total
    return out
