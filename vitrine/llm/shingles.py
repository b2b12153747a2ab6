"""Hashed word shingles of many texts at once, computed on their bytes with numpy."""

from __future__ import annotations

import numpy as np

SIZE = 5
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_PLACES = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB], np.uint64)
_BYTES = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BLANKS = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_PUNCTUATION = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])
_powers = np.ones((2, 1), np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit numbers (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * _PLACES[0]
    x = (x ^ (x >> np.uint64(27))) * _PLACES[1]
    return x ^ (x >> np.uint64(31))


def _powers_up_to(n: int) -> np.ndarray:
    global _powers
    if _powers.shape[1] < n:
        steps = np.repeat([[_FACTOR], [_INVERSE]], 2 * n, axis=1)
        steps[:, 0] = 1
        _powers = np.cumprod(steps, axis=1, dtype=np.uint64)
    return _powers


def word_hashes(texts: list[bytes | None], split_punctuation: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words begin (one entry more than texts).

    Words are runs of bytes between ASCII white space (and ASCII punctuation, if asked);
    A-Z count as a-z, all else must agree byte for byte.
    """
    data = np.frombuffer(b"".join(t.lower() for t in texts if t), np.uint8)
    edges = np.concatenate([[0], np.cumsum([len(t) if t else 0 for t in texts], dtype=np.int64)])
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    inside = ~(_PUNCTUATION if split_punctuation else _BLANKS)[data]
    joins = np.zeros(len(data) + 1, bool)
    joins[edges] = True
    before, after = np.concatenate([[False], inside[:-1]]), np.concatenate([inside[1:], [False]])
    first = np.flatnonzero(inside & (~before | joins[:-1]))
    last = np.flatnonzero(inside & (~after | joins[1:]))
    up, down = _powers_up_to(len(data) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[data] * up[:len(data)], dtype=np.uint64)])
    return mix((sums[last + 1] - sums[first]) * down[first]), np.searchsorted(first, edges)


def shingles(texts: list[bytes | None], split_punctuation: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's five-word shingles in order of place, and where each text's shingles begin.

    A text of one to four words has one shingle, its whole sequence; one without words has none.
    """
    words, starts = word_hashes(texts, split_punctuation)
    counts = np.diff(starts)
    n = np.where(counts >= SIZE, counts - SIZE + 1, (counts > 0).astype(np.int64))
    begins = np.concatenate([[0], np.cumsum(n)])
    padded = np.concatenate([words, np.zeros(SIZE, np.uint64)])
    rolling = sum(padded[k:k + len(words)] * _PLACES[k] for k in range(SIZE))
    out = rolling[np.repeat(starts[:-1] - begins[:-1], n) + np.arange(begins[-1])]
    for i in np.flatnonzero((counts > 0) & (counts < SIZE)):
        own = words[starts[i]:starts[i + 1]]
        out[begins[i]] = (own * _PLACES[:len(own)]).sum(dtype=np.uint64) + np.uint64(len(own))
    return mix(out), begins
