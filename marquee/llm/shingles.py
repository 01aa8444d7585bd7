"""Word shingles of texts as sorted arrays of 64-bit numbers."""

from __future__ import annotations

import numpy as np

WORDS = 4

_rng = np.random.default_rng(20240229)
# Random odd factors: by byte value, by place in the word (repeating) and by place in the shingle.
_BYTE = _rng.integers(0, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE = _rng.integers(0, 2**63, 64, np.uint64) * np.uint64(2) + np.uint64(1)
_WORD = _rng.integers(0, 2**63, 16, np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]

_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _words(data: bytes) -> np.ndarray:
    """A number for each word; words part at blanks, tabs and line breaks, and A-Z count as a-z."""
    raw = np.frombuffer(data, np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate([[True], _WHITE[raw], [True]]).view(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    sizes = ends - starts
    letters = raw[~_WHITE[raw]]
    starts = np.cumsum(sizes) - sizes
    place = np.arange(len(letters)) - np.repeat(starts, sizes)
    value = _BYTE[letters] * _PLACE[place & 63]
    if sizes.max() > 64:
        value = _mixed(value + (place >> 6).astype(np.uint64))
    return _mixed(np.add.reduceat(value, starts) + sizes.astype(np.uint64))


def shingle_set(text: str | None, words: int = WORDS) -> np.ndarray:
    """The distinct shingles of ``text``, ascending. A text with fewer words is one shingle; one without words has none."""
    hashes = _words((text or "").encode("utf-8", "replace"))
    n = min(words, len(hashes))
    if not n:
        return np.empty(0, np.int64)
    count = len(hashes) - n + 1
    mixed = np.full(count, n, np.uint64)
    for i in range(n):
        mixed += hashes[i : i + count] * _WORD[i]
    return np.unique(_mixed(mixed).astype(np.int64))


def set_digest(shingles: np.ndarray) -> int | None:
    """A number that equal shingle sets share; None for an empty set."""
    if not len(shingles):
        return None
    return int(_mixed(shingles.astype(np.uint64) * _WORD[-1]).sum(dtype=np.uint64).astype(np.int64))


BANDS = 32
BAND_ROWS = 4
_ORDERS = _rng.integers(0, 2**63, BANDS * BAND_ROWS, np.uint64) * np.uint64(2) + np.uint64(1)


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """Keys of which two sets share at least one unless they differ a lot; none for an empty set.

    Each key combines the least shingle under several random orders. Two sets
    of Jaccard similarity s agree on an order with probability s, so all keys
    differ with probability (1 - s**BAND_ROWS)**BANDS: below 1e-10 at 0.85 and
    below 1e-7 at 0.8.
    """
    if not len(shingles):
        return np.empty(0, np.int64)
    least = np.full(len(_ORDERS), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 4096):
        part = shingles[at : at + 4096].astype(np.uint64)
        np.minimum(least, (_ORDERS[:, None] * part).min(axis=1), out=least)
    bands = _mixed(least).reshape(BANDS, BAND_ROWS) * _WORD[:BAND_ROWS]
    return _mixed(bands.sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).astype(np.int64)
