"""Groups of near-duplicate texts: a Jaccard join on word shingles.

Two texts link when their shingle sets overlap enough; groups are what links
connect. The join finds every link between different groups without writing
out pairs.

1. Texts with equal shingle sets become one set.
2. A few keys of each set, made from its least shingles under random orders,
   bring candidates together: sets that share a key form a cluster. Two sets
   that link share one all but surely (see ``shingles.band_keys``), while sets
   that only have a passage in common hardly ever do.
3. The sets of whole clusters meet in blocks of bounded size. A cluster larger
   than a block is dealt over several, and each pair of them meets once.
4. In a block, each set searches the inverted lists of its shingles for sets
   that occur in the required number T of them. As in DivideSkip, the short
   lists are merged and counted, and the sets found often enough are probed in
   the long lists by binary search. Sets that are connected already are
   skipped, so a large group of copies costs little more than one search each.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from marquee.llm.shingles import WORDS, band_keys, set_digest, shingle_set
from marquee.operators.graph import connected_components
from marquee.operators.skew import split_join
from marquee.sources.storage import materialise

SIMILARITY = 0.85
# Sets in a block, and shingles in a block on average; blocks are searched in memory.
BLOCK_SETS = 4096
BLOCK_SHINGLES = 4_000_000
# Weight of a probe against a merge step in the choice of long lists, as measured for DivideSkip.
PROBE_COST = 0.0085


def required_overlap(a: int | np.ndarray, b: int | np.ndarray, percent: int) -> int | np.ndarray:
    """Least overlap with which sets of sizes ``a`` and ``b`` reach ``percent`` Jaccard similarity."""
    return -(-percent * (a + b) // (100 + percent))


class ListIndex:
    """Inverted lists of a block of sets, searched for T occurrences."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent = percent
        self.sizes = np.array([len(s) for s in sets], np.int64)
        self.starts = np.append(0, np.cumsum(self.sizes))
        values, self.lists = np.unique(np.concatenate(sets), return_inverse=True)
        owner = np.repeat(np.arange(len(sets)), self.sizes)
        # Lists one after another, each ascending, as one array of (list, set) keys.
        self.keys = np.sort(self.lists * len(sets) + owner)
        self.members = self.keys % len(sets)
        self.ends = np.searchsorted(self.keys, np.arange(1, len(values) + 1) * len(sets))
        self.begins = np.append(0, self.ends[:-1])
        self.labels = np.arange(len(sets))

    def search(self, i: int) -> Iterator[int]:
        """Sets before ``i`` that link with it and were not connected to it yet, connecting them."""
        lists = self.lists[self.starts[i] : self.starts[i + 1]]
        lengths = self.ends[lists] - self.begins[lists]
        if lengths.max(initial=0) < 2:
            return
        size = int(self.sizes[i])
        least = -(-self.percent * size // 100)
        longest = int(lengths.max())
        n_long = min(least - 1, int(least / (PROBE_COST * math.log2(longest) + 1)))
        order = np.argsort(lengths, kind="stable")
        short, long = lists[order[: len(lists) - n_long]], lists[order[len(lists) - n_long :]]
        short = short[self.ends[short] - self.begins[short] > 1]
        if not len(short):
            return
        merged = np.concatenate([self.members[self.begins[x] : self.ends[x]] for x in short.tolist()])
        counts = np.bincount(merged[merged < i], minlength=1)
        found = np.flatnonzero(counts)
        need = required_overlap(size, self.sizes[found], self.percent)
        fits = (need <= np.minimum(size, self.sizes[found])) & (counts[found] >= need - n_long)
        found, need = found[fits], need[fits]
        order = np.argsort(-counts[found], kind="stable")
        found, need = found[order], need[order]
        step = 4
        while len(found):
            apart = self.labels[found] != self.labels[i]
            found, need = found[apart], need[apart]
            some, found = found[:step], found[step:]
            limits, need = need[:step], need[step:]
            if len(some):
                probes = long[:, None] * len(self.sizes) + some
                at = np.minimum(np.searchsorted(self.keys, probes), len(self.keys) - 1)
                total = counts[some] + (self.keys[at] == probes).sum(axis=0)
                for other in some[total >= limits].tolist():
                    if self.labels[other] != self.labels[i]:
                        self.labels[self.labels == self.labels[other]] = self.labels[i]
                        yield other
            step *= 4


def _summaries(words: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Size, digest and keys of each text's set."""
        for batch in batches:
            sets = [shingle_set(t, words) for t in batch.text]
            n = [len(s) for s in sets]
            yield pd.DataFrame(
                {"doc_id": batch.doc_id, "n_shingles": n, "node": pd.array([set_digest(s) for s in sets], "Int64"), "keys": [band_keys(s) for s in sets]}
            )

    return summarise


def _link_block(words: int, percent: int):
    def link(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        """Links between sets of one block that connect what they have in common."""
        # By digest, as a text may have come along with another one of its id.
        sets = {set_digest(s): s for s in (shingle_set(t, words) for t in rows.text)}
        sets.pop(None, None)
        if not sets:
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        index, nodes = ListIndex(list(sets.values()), percent), list(sets)
        links = [(nodes[i], nodes[j]) for i in range(len(sets)) for j in index.search(i)]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return link


def near_duplicate_groups(docs: DataFrame, similarity: float = SIMILARITY, words: int = WORDS) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_shingles and component_id.

    ``component_id`` is the least doc_id of the texts that links connect,
    where a link is a Jaccard similarity of at least ``similarity`` (whole
    percents) between sets of ``words``-word shingles. Null and empty texts
    have no shingles and stand alone. Rows with equal texts belong together,
    also under one or no doc_id.
    """
    percent = round(100 * similarity)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    # Ids go through pandas as text, which also holds large ones next to nulls.
    found = texts.select(F.col("doc_id").cast("string"), "text").mapInPandas(
        _summaries(words), "doc_id string, n_shingles long, node long, keys array<long>"
    )
    sets = materialise(found.withColumn("doc_id", F.col("doc_id").cast("long")))
    distinct = sets.where("node is not null").dropDuplicates(["node"]).select("node", "keys")
    # Each set links to the one before it among those with the same key.
    lists = W.partitionBy("key").orderBy("node")
    shared = (
        distinct.select("node", F.explode("keys").alias("key"))
        .withColumn("before", F.lag("node").over(lists))
        .where(F.col("before").isNotNull())
        .select("node", "before")
        .distinct()
    )
    clusters = materialise(connected_components(shared))
    groups = connected_components(_links(texts, sets, clusters, words, percent))
    members = sets.select("doc_id", "n_shingles", "node")
    known = split_join(members, groups, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "node").alias("component")
    )
    least = known.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return split_join(known, least, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def _links(texts: DataFrame, sets: DataFrame, clusters: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) between sets, enough to connect each group."""
    chosen = sets.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n"))
    candidates = split_join(chosen, clusters, "node").select("doc_id", "node", "n", F.col("component").alias("cluster"))
    sizes = candidates.groupBy("cluster").agg(F.count(F.lit(1)).alias("members"), F.sum("n").alias("weight"))
    totals = sizes.agg(F.sum("members").alias("members"), F.sum("weight").alias("weight")).first()
    fill = lambda members, weight: F.greatest(
        F.ceil(members * 2 / F.lit(BLOCK_SETS)), F.ceil(weight * 2 / F.lit(BLOCK_SHINGLES)), F.lit(1)
    )
    blocks = max(1, math.ceil(2 * (totals.members or 0) / BLOCK_SETS), math.ceil(2 * (totals.weight or 0) / BLOCK_SHINGLES))
    # Small clusters share blocks; a large one is dealt into parts, and every two parts make a block.
    sizes = sizes.select("cluster", fill(F.col("members"), F.col("weight")).cast("int").alias("parts"))
    placed = split_join(candidates, sizes, "cluster").withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    pairs = F.transform(
        F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: other != F.col("part")),
        lambda other: F.struct(
            F.col("cluster").alias("block"), F.least(other, "part").alias("low"), F.greatest(other, "part").alias("high")
        ),
    )
    alone = F.array(F.struct(F.pmod(F.xxhash64("cluster"), F.lit(blocks)).alias("block"), F.lit(-1).alias("low"), F.lit(-1).alias("high")))
    placed = placed.select("doc_id", "node", F.when(F.col("parts") > 1, pairs).otherwise(alone).alias("blocks"))
    # The id may be null or repeated; a text that comes along by its id does no harm.
    texts = texts.withColumn("_id", F.coalesce("doc_id", F.lit(-(2**63)))).select("_id", "text")
    placed = placed.withColumn("_id", F.coalesce("doc_id", F.lit(-(2**63)))).select("_id", "blocks")
    return (
        split_join(texts, placed, "_id")
        .select("text", F.explode("blocks").alias("at"))
        .select("text", "at.*")
        .groupBy("block", "low", "high")
        .applyInPandas(_link_block(words, percent), "a long, b long")
    )
