"""Document fingerprints that stay close when a text changes a little.

Byte triplets from a window sliding over the text are hashed into buckets and
counted. The fingerprint says for each bucket in which quartile of the counts
it lies, after a byte for the text's length on a logarithmic scale. Cutting,
adding or replacing a part of a text moves few buckets to another quartile,
so two fingerprints can be compared without the texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKETS = 256
# Places of each triplet's bytes in the window.
TRIPLETS = ((0, 1, 2), (0, 1, 3), (0, 2, 4))
# Odd multipliers that mix the bytes of a triplet; the top bits choose the bucket.
_MIX = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)
# The difference between quartiles 0 and 3 counts double.
STEP_COSTS = (0, 1, 2, 6)
# Two unrelated texts, whose quartiles agree only by chance, differ by this much on average.
LIMIT = BUCKETS * 26 // 16
_PIECE = 1 << 22


def bucket_counts(data: bytes) -> np.ndarray:
    """How many triplets of ``data`` fall into each bucket."""
    total = np.zeros(BUCKETS, np.int64)
    for start in range(0, len(data), _PIECE):
        # Pieces overlap by the window, so that long texts count whole in bounded memory.
        part = np.frombuffer(data, np.uint8)[start : start + _PIECE + 4].astype(np.uint32)
        for n, places in enumerate(TRIPLETS):
            size = min(len(part) - places[-1], _PIECE)
            if size > 0:
                mixed = np.full(size, n * 0x27D4EB2F, np.uint32)
                for place, factor in zip(places, _MIX):
                    mixed ^= part[place : place + size] * np.uint32(factor)
                    mixed *= np.uint32(0x2C1B3C6D)
                total += np.bincount(mixed >> np.uint32(24), minlength=BUCKETS)
    return total


def fingerprint_of(text: str | None) -> str:
    """Two hex digits for the length, then two bits for each bucket's quartile, in hex."""
    data = (text or "").encode("utf-8", "replace")
    counts = bucket_counts(data)
    ordered = np.sort(counts)
    limits = ordered[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    codes = np.searchsorted(limits, counts, side="left").astype(np.uint8).reshape(-1, 4)
    packed = codes[:, 0] << 6 | codes[:, 1] << 4 | codes[:, 2] << 2 | codes[:, 3]
    length = min(255, round(8 * math.log2(len(data) + 1)))
    return f"{length:02x}{packed.tobytes().hex()}"


@F.pandas_udf(T.StringType())
def fingerprint(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Fingerprint of each text. Equal texts have equal ones; a null text counts as empty."""
    for batch in texts:
        yield batch.map(fingerprint_of)


def differences(a: list[str], b: list[str]) -> np.ndarray:
    """Bounded difference, 0 to ``LIMIT``, of each two fingerprints."""
    unpack = lambda prints: np.frombuffer(bytes.fromhex("".join(prints)), np.uint8).reshape(len(prints), -1).astype(np.int16)
    x, y = unpack(a), unpack(b)
    total = np.abs(x[:, 0] - y[:, 0]).astype(np.int64)
    costs = np.array(STEP_COSTS)
    for shift in (6, 4, 2, 0):
        total += costs[np.abs((x[:, 1:] >> shift & 3) - (y[:, 1:] >> shift & 3))].sum(axis=1)
    return np.minimum(total, LIMIT)


@F.pandas_udf(T.DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """1 for equal fingerprints down to 0 for those as far apart as unrelated texts; null if either is null."""
    out = pd.Series(pd.NA, index=a.index, dtype="Float64")
    known = (a.notna() & b.notna()).to_numpy()
    if known.any():
        out[known] = 1 - differences(a[known].tolist(), b[known].tolist()) / LIMIT
    return out
