"""Nearest vectors by cosine, found along shifted Hilbert curves.

Vectors are projected to a few dimensions, shifted and numbered by their place
on a Hilbert curve, which keeps most of what is close in space close on the
line. One curve cuts many neighbours apart, so there are several, each with
its own projection and shift. Spark sorts each curve by range and cuts it into
windows of equal size. A query meets the vectors of its own window and of the
ones around it; the nearest from all curves are merged and ranked by their
exact cosine.

Neighbours of vectors without low-dimensional structure lie far apart on every
curve, at a distance that grows with the table. A query therefore looks into as
many windows as hold a fixed share of all vectors, and into three at least.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from marquee.operators.skew import split_join
from marquee.sources.storage import materialise

CURVES = 12
WINDOW = 2048
# Part of all vectors that a query meets on each curve, at least.
LEAST_MET = 1 / 16
# Queries that are compared with a window at a time.
BATCH = 1024
DIMENSIONS = 8
BITS = 7
# Vectors that the projections are scaled by, at most.
SAMPLE = 4096
_SEED = 20240611


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place of each cell (rows of coordinates below 2**bits) on the Hilbert curve, by Skilling's transform."""
    x = cells.T.astype(np.int64).copy()
    n = len(x)
    bit = 1 << (bits - 1)
    while bit > 1:
        low = bit - 1
        for i in range(n):
            inverted = (x[i] & bit) != 0
            swapped = np.where(inverted, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(inverted, x[0] ^ low, x[0] ^ swapped)
            x[i] ^= swapped
        bit >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    bit = 1 << (bits - 1)
    while bit > 1:
        flip ^= np.where((x[n - 1] & bit) != 0, bit - 1, 0)
        bit >>= 1
    x ^= flip
    keys = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for i in range(n):
            keys = keys << 1 | (x[i] >> b & 1)
    return keys


class Curves:
    """Projections and shifts of all curves, scaled to a sample of unit vectors."""

    def __init__(self, sample: np.ndarray, curves: int, dimensions: int = DIMENSIONS):
        rng = np.random.default_rng(_SEED)
        size = sample.shape[1]
        dimensions = min(dimensions, size)
        self.centre = sample.mean(axis=0)
        self.projections = [np.linalg.qr(rng.normal(size=(size, dimensions)))[0] for _ in range(curves)]
        self.shifts = rng.uniform(-0.1, 0.1, (curves, dimensions))
        self.spreads = [np.maximum(((sample - self.centre) @ p).std(axis=0), 1e-9) for p in self.projections]

    def keys(self, curve: int, unit: np.ndarray) -> np.ndarray:
        """Place of each unit vector on one curve; eight standard deviations fill its space."""
        placed = (unit - self.centre) @ self.projections[curve] / self.spreads[curve] / 8 + 0.5 + self.shifts[curve]
        return hilbert_keys(np.clip(placed * (1 << BITS), 0, (1 << BITS) - 1).astype(np.int64))


def _unit(vectors: pd.Series) -> np.ndarray:
    stacked = np.stack(vectors.to_list()).astype(np.float64)
    return stacked / np.linalg.norm(stacked, axis=1, keepdims=True)


def _search(nearest: int):
    def search(rows: pd.DataFrame) -> pd.DataFrame:
        """The nearest vectors in one window for each query that looks into it."""
        points, queries = rows[~rows.asks], rows[rows.asks]
        if not len(points) or not len(queries):
            return pd.DataFrame({"query": [], "vec_id": [], "score": []}).astype({"query": "int64", "vec_id": "int64"})
        unit = _unit(points.vector).T
        first = np.array([ids[0] for ids in points.ids])
        found = []
        for start in range(0, len(queries), BATCH):
            batch = queries.iloc[start : start + BATCH]
            for query, row in zip(batch.node, _unit(batch.vector) @ unit):
                best = np.argpartition(-row, min(nearest, len(row)) - 1)[:nearest]
                # Equal scores at the edge are all considered; the least id wins.
                best = np.flatnonzero(row >= row[best].min())
                best = best[np.lexsort((first[best], -row[best]))][:nearest]
                found += [(query, i, row[b]) for b in best for i in points.ids.iloc[b]]
        return pd.DataFrame(found, columns=["query", "vec_id", "score"])

    return search


def nearest_vectors(
    vectors: DataFrame, queries: Column, nearest: int = 5, curves: int = CURVES, window: int = WINDOW
) -> DataFrame:
    """The ``nearest`` rows by cosine for each row of ``vectors`` (vec_id, embedding) for which ``queries`` holds.

    Returns query_id, rank, vec_id and score, nearest first and equal scores
    by vec_id. A row is never its own neighbour, nor is another row of its
    vec_id. Vectors that are null, zero, hold a null or a number that is not
    finite, or differ in length from most, take no part. More curves or wider
    windows find more of the true neighbours and cost in proportion. In large
    tables each query meets ``LEAST_MET`` of all vectors on each curve, so the
    cost of a query grows with the table.
    """
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(
        finite & F.exists("embedding", lambda x: x != 0)
    )
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", queries.alias("asks"))
    common = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.col("count").desc(), "size").first()
    # Equal vectors are one node, known by its least ids: ties go to them, so no other can be an answer.
    least = W.partitionBy("vector").orderBy("vec_id")
    rows = rows.where(F.size("embedding") == (common.size if common else 0)).withColumnRenamed("embedding", "vector")
    ids = (
        rows.select("vector", "vec_id")
        .distinct()
        .withColumn("place", F.row_number().over(least))
        .where(F.col("place") <= nearest + 1)
        .groupBy("vector")
        .agg(F.array_sort(F.collect_list("vec_id")).alias("ids"))
    )
    asked = rows.groupBy("vector").agg(F.max("asks").alias("asks"))
    nodes = materialise(
        ids.join(asked, "vector").select(F.col("ids")[0].alias("node"), "ids", F.coalesce("asks", F.lit(False)).alias("asks"), "vector")
    )
    placed, size = _windows(nodes, curves, window)
    reach = max(1, math.ceil((size * LEAST_MET / window - 1) / 2))
    around = F.sequence(F.greatest(F.col("window") - reach, F.lit(0)), F.least(F.col("window") + reach, F.lit(size // window)))
    beside = F.when(F.col("asks"), F.transform(around, lambda w: F.struct(w.alias("window"), F.lit(True).alias("asks"))))
    own = F.array(F.struct(F.col("window"), F.lit(False).alias("asks")))
    found = (
        placed.select("curve", "node", "ids", "vector", F.explode(F.concat(own, F.coalesce(beside, F.array().cast("array<struct<window:long,asks:boolean>>")))).alias("at"))
        .select("curve", "node", "ids", "vector", "at.*")
        .groupBy("curve", "window")
        .applyInPandas(_search(nearest + 1), "query long, vec_id long, score double")
        .groupBy("query", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    best = W.partitionBy("query").orderBy(F.col("score").desc(), "vec_id")
    found = found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= nearest + 1).drop("place")
    asking = rows.where("asks").select(F.col("vec_id").alias("query_id"), "vector").distinct()
    asking = split_join(asking, nodes.select("vector", F.col("node").alias("query")), "vector").select("query_id", "query")
    ranked = W.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (
        split_join(asking, found, "query")
        .where(F.col("query_id") != F.col("vec_id"))
        .withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= nearest)
        .select("query_id", "rank", "vec_id", "score")
    )


def _windows(nodes: DataFrame, curves: int, window: int) -> tuple[DataFrame, int]:
    """Every node on every curve, with the number of its window there, and the number of nodes."""
    sample = nodes.orderBy(F.xxhash64("node"), "node").limit(SAMPLE).select("vector").toPandas()
    if not len(sample):
        return nodes.select(F.lit(0).alias("curve"), "*", F.lit(0).cast("long").alias("window")), 0
    shapes = Curves(_unit(sample.vector), curves)

    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                unit = _unit(batch.vector)
                for curve in range(curves):
                    yield batch.assign(curve=curve, key=shapes.keys(curve, unit))

    line = nodes.mapInPandas(keyed, "node long, ids array<long>, asks boolean, vector array<float>, curve int, key long")
    # Sorted by range, a row's number in its task and the sizes of the tasks before give its place.
    line = line.repartitionByRange("curve", "key", "node").sortWithinPartitions("curve", "key", "node")
    line = materialise(line.withColumn("_at", F.monotonically_increasing_id()))
    task = F.shiftright("_at", 33)
    sizes = line.groupBy(task.alias("task")).agg(F.count(F.lit(1)).alias("n")).orderBy("task").collect()
    before, total = [], 0
    for size in sizes:
        before += [F.lit(size.task), F.lit(total)]
        total += size.n
    place = F.create_map(*before)[task] + F.col("_at").bitwiseAND((1 << 33) - 1) - F.col("curve") * (total // curves)
    return line.withColumn("window", F.floor(place / window)).drop("key", "_at"), total // curves
