"""A small causal self-attention language model over token entries, in numpy.

One attention head looks back over a window of entries, helped by a learnt weight for each
distance; the result is added to the last entry's own vector and turned into chances of the next
entry. Queries, keys and values hang on one entry each, so they are looked up, not computed anew.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SCORED = 32  # predictions of a window
CONTEXT = 16  # entries before them that all of them can look back on
WIDTH = 32
MOST_NORM = {"own": 8.0, "value": 4.0, "out": 5.0, "query": 8.0, "key": 8.0}  # keeps every exponent under 80, so none overflows
Weights = dict[str, np.ndarray]
_AGE = CONTEXT + np.arange(SCORED)[:, None] - np.arange(CONTEXT + SCORED)  # distance from prediction i back to entry j
_AHEAD = np.where(_AGE < 0, np.float32(-1e9), np.float32(0))


def new_weights(log_chance: np.ndarray, seed: int = 0) -> Weights:
    """A model that starts from each entry's overall chance. Entry 0 opens and closes texts."""
    r, n = np.random.default_rng(seed), len(log_chance)
    draw = lambda scale: (scale * r.standard_normal((n, WIDTH))).astype(np.float32)
    return {"own": draw(0.3), "query": draw(0.3), "key": draw(0.3), "value": draw(0.1), "out": draw(0.1),
            "distance": np.zeros(CONTEXT + SCORED, np.float32), "bias": log_chance.astype(np.float32)}


def windows(entries: np.ndarray, starts: np.ndarray, at_once: int = 32) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Cut texts into overlapping windows that predict every entry, and each text's end, once.

    `starts` says where each text begins in `entries` (one more than texts). Yields, for `at_once` windows
    each time, what they read, what they predict (-1: nothing) and the text of each. Before its first
    entry a text reads as entry 0.
    """
    sizes = np.diff(starts) + 1
    n = -(-sizes // SCORED)
    texts = np.repeat(np.arange(len(n)), n)
    firsts = (np.arange(len(texts)) - np.repeat(np.cumsum(n) - n, n)) * SCORED
    padded = np.concatenate([entries, [0]])
    for lo in range(0, len(texts), 16 * at_once):
        text, at = texts[lo:lo + 16 * at_once], firsts[lo:lo + 16 * at_once, None] + np.arange(-CONTEXT, SCORED)
        size, begin = sizes[text][:, None], starts[:-1][text][:, None]
        # A place in a text reads the entry before it and predicts its own.
        read = np.where((at > 0) & (at < size), padded.take(begin + at - 1, mode="clip"), 0)
        ahead = at[:, CONTEXT:]
        wanted = np.where(ahead < size - 1, padded.take(begin + ahead, mode="clip"), np.where(ahead == size - 1, 0, -1))
        yield from ((read[i:i + at_once], wanted[i:i + at_once], text[i:i + at_once]) for i in range(0, len(text), at_once))


def _attend(w: Weights, read: np.ndarray) -> tuple:
    last = read[:, CONTEXT:]
    q, k, v = w["query"].take(last, 0), w["key"].take(read, 0), w["value"].take(read, 0)
    a = q @ np.ascontiguousarray(k.transpose(0, 2, 1))
    a += w["distance"][np.abs(_AGE)] + _AHEAD
    np.exp(a, out=a)
    a /= (a @ np.ones(a.shape[2], a.dtype))[..., None]
    return last, q, k, v, a, w["own"].take(last, 0) + a @ v


def _scores(w: Weights, h: np.ndarray) -> np.ndarray:
    """Unscaled log chances of all entries. One product for each window: the linear algebra library would take several threads for a large one."""
    z = h @ np.ascontiguousarray(w["out"].T)
    z += w["bias"]
    return z


def _pick(z: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    return z.reshape(-1, z.shape[2])[np.arange(wanted.size), wanted.reshape(-1)].reshape(wanted.shape)


def log_chances(w: Weights, read: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Natural log of the chance of each wanted entry (0 where nothing is wanted)."""
    z = _scores(w, _attend(w, read)[-1])
    own = _pick(z, wanted)
    return np.where(wanted >= 0, own - np.log(np.exp(z, out=z) @ np.ones(z.shape[2], z.dtype)), 0)


def gradients(w: Weights, read: np.ndarray, wanted: np.ndarray) -> tuple[float, Weights]:
    """Mean loss over the wanted entries, and its slope by every weight."""
    last, q, k, v, a, h = _attend(w, read)
    real, (i, j) = wanted >= 0, np.nonzero(wanted >= 0)
    z = np.exp(_scores(w, h))
    z /= z.sum(2, keepdims=True)
    loss = -np.log(_pick(z, wanted)[real] + 1e-30).mean()
    z[i, j, wanted[i, j]] -= 1
    z *= (real / len(i)).astype(z.dtype)[..., None]
    dh = z @ w["out"]
    da = dh @ v.transpose(0, 2, 1)
    ds = a * (da - (da * a).sum(2, keepdims=True))
    n = len(w["own"])
    return float(loss), {
        "own": _sum_rows(last, dh, n), "query": _sum_rows(last, ds @ k, n), "key": _sum_rows(read, ds.transpose(0, 2, 1) @ q, n),
        "value": _sum_rows(read, a.transpose(0, 2, 1) @ dh, n), "out": (z.transpose(0, 2, 1) @ h).sum(0), "bias": z.sum((0, 1)),
        "distance": np.bincount(np.abs(_AGE).reshape(-1), ds.sum(0).reshape(-1), len(w["distance"])).astype(z.dtype)}


def _sum_rows(entries: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """Sum of the rows of each entry."""
    entries, rows = entries.reshape(-1), rows.reshape(-1, WIDTH)
    order = np.argsort(entries, kind="stable")
    found, first = np.unique(entries[order], return_index=True)
    out = np.zeros((n, WIDTH), rows.dtype)
    out[found] = np.add.reduceat(rows[order], first, axis=0)
    return out


def to_vector(w: Weights) -> np.ndarray:
    """All weights in a row."""
    return np.concatenate([w[k].reshape(-1) for k in sorted(w)])


def from_vector(vector: np.ndarray, like: Weights) -> Weights:
    ends = np.cumsum([like[k].size for k in sorted(like)])
    return {k: part.reshape(like[k].shape) for k, part in zip(sorted(like), np.split(vector, ends[:-1]))}


class Trainer:
    """Adam steps on batches of windows."""

    def __init__(self, weights: Weights, rate: float = 0.01):
        self.weights, self.rate, self.steps = {k: v.copy() for k, v in weights.items()}, rate, 0
        self._mean, self._square = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))

    def step(self, read: np.ndarray, wanted: np.ndarray) -> float:
        loss, slope = gradients(self.weights, read, wanted)
        self.steps += 1
        rate = self.rate * np.sqrt(1 - 0.99 ** self.steps) / (1 - 0.9 ** self.steps)
        for k, g in slope.items():
            self._mean[k] += 0.1 * (g - self._mean[k])
            self._square[k] += 0.01 * (g * g - self._square[k])
            self.weights[k] -= np.float32(rate) * self._mean[k] / (np.sqrt(self._square[k]) + np.float32(1e-8))
            if k in MOST_NORM:
                norm = np.linalg.norm(self.weights[k], axis=1, keepdims=True)
                self.weights[k] *= np.minimum(1, MOST_NORM[k] / np.maximum(norm, 1e-9))
        return loss
