"""Cutting a sequence of sums into runs of steady mean."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Costs closer than this count as equal; they are sums of rounded quotients.
_EVEN = 1e-7


def cut_into_runs(n: np.ndarray, total: np.ndarray, squares: np.ndarray, penalty: float) -> list[int]:
    """Where the runs start that have the least total error plus ``penalty`` for each after the first.

    Each place holds a count of values, their sum and their sum of squares;
    the error of a run is the squared difference of its values from their
    mean. Ties go to fewer runs, then to the earliest starts.
    """
    places = len(n)
    sums = [np.concatenate([[0], np.cumsum(x, dtype="float64")]) for x in (n, total, squares)]
    cost, runs = np.zeros(places + 1), np.zeros(places + 1, int)
    cost[places] = -penalty
    end = np.zeros(places, int)
    for start in range(places - 1, -1, -1):
        count, total_, squares_ = (x[start + 1 :] - x[start] for x in sums)
        whole = squares_ - total_ * total_ / count + penalty + cost[start + 1 :]
        even = np.flatnonzero(whole <= whole.min() + _EVEN)
        best = even[np.argmin(runs[start + 1 :][even])]
        end[start], cost[start], runs[start] = start + 1 + best, whole[best], runs[start + 1 + best] + 1
    starts, at = [], 0
    while at < places:
        starts.append(at)
        at = end[at]
    return starts


_RUNS = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("mean", T.DoubleType())]))


@F.pandas_udf(_RUNS)
def best_runs(n: pd.Series, total: pd.Series, squares: pd.Series, penalty: pd.Series) -> pd.Series:
    """The runs that ``cut_into_runs`` finds, as (start, mean)."""
    found = []
    for counts, totals, squared, each in zip(n, total, squares, penalty):
        starts = cut_into_runs(counts, totals, squared, each)
        means = np.add.reduceat(totals, starts) / np.add.reduceat(counts, starts)
        found.append([{"start": int(s), "mean": float(m)} for s, m in zip(starts, means)])
    return pd.Series(found)
