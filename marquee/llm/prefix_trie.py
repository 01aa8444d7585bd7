"""A trie of conversations that begin alike, to see which openings are shared.

A conversation is a sequence of turns, and each distinct beginning is a node.
The trie is kept compacted: a row of nodes with one child each and no
conversation ending in them is one edge. It is searched as a z-fast trie. Of
the depths that an edge covers, the one divisible by the largest power of two
is its handle. To find where a conversation leaves the trie, its beginnings
are looked up among the handles by a binary search over such depths, so a
conversation of n turns takes about log2(n) lookups, each a join on a digest.

Conversations are added in batches. A batch holds, for each place where
waiting conversations leave the trie, the longest of those that go on with the
same turn; all of a batch go in at once, and edges are cut where they branch
off. The others search on from there. Equal conversations go in once, and no
step gathers the conversations of a node in one place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.merkle import record_digest
from marquee.operators.skew import split_join
from marquee.sources.storage import materialise

ROOT = ""
WORD = r"[^\x20\x09-\x0D]+"

_NODE = (
    "node string, parent string, above int, depth int, edge array<string>, "
    "spoken array<long>, spoken_above long, handle string, head string"
)


_SEQUENCE = T.StructType(
    [T.StructField("path", T.ArrayType(T.StringType())), T.StructField("spoken", T.ArrayType(T.LongType()))]
)


@F.pandas_udf(_SEQUENCE)
def _beginnings(turns: pd.Series, words: pd.Series) -> pd.DataFrame:
    """A digest of each beginning and its number of words, given the digest and words of a conversation's turns."""
    paths = []
    for digests in turns:
        path, now = [], ROOT
        for digest in digests:
            now = hashlib.md5((now + digest).encode(), usedforsecurity=False).hexdigest()
            path.append(now)
        paths.append(path)
    return pd.DataFrame({"path": paths, "spoken": [np.cumsum(w, dtype="int64") for w in words]})


def sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, node, path, spoken): the conversations of ``turns`` (conv_id, turn, role, text).

    ``path`` has a digest of each beginning, ``node`` is the last of them and
    ``spoken`` the number of words up to there. Turns are in order of their
    number, null first, equal numbers by a digest of role and text; null roles
    and texts are empty. ``conversations`` may add ids without turns. Rows
    without an id are left out.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    known = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.struct("turn", record_digest(role, text).alias("digest"), F.regexp_count(text, F.lit(WORD)).alias("words")).alias("_turn"),
    )
    if conversations is not None:
        silent = conversations.where(F.col("conv_id").isNotNull()).select("conv_id").distinct()
        known = known.unionByName(silent, allowMissingColumns=True)
    whole = known.groupBy("conv_id").agg(F.sort_array(F.collect_list("_turn")).alias("_turns"))
    made = _beginnings(F.col("_turns.digest"), F.col("_turns.words"))
    return whole.select("conv_id", made.alias("_made")).select(
        "conv_id", F.coalesce(F.try_element_at("_made.path", F.lit(-1)), F.lit(ROOT)).alias("node"), "_made.*"
    )


def _fattest(low: Column, high: Column) -> Column:
    """The number above ``low`` and up to ``high`` that the largest power of two divides."""
    power = F.length(F.bin(low.bitwiseXOR(high).cast("long"))) - 1
    return F.call_function("shiftleft", F.call_function("shiftright", high, power), power)


def _edges(rows: DataFrame) -> DataFrame:
    """``rows`` with the handle and the first beginning of each edge, as the trie keeps them."""
    handle = F.element_at("edge", _fattest(F.col("above"), F.col("depth")) - F.col("above"))
    rows = rows.withColumn("handle", handle).withColumn("head", F.element_at("edge", 1))
    return rows.select(*[part.split()[0] for part in _NODE.split(", ")])


def _locate(waiting: DataFrame, trie: DataFrame, longest: int) -> DataFrame:
    """``waiting`` with the depth at which each conversation leaves the trie, and the edge where it does.

    ``at`` becomes that depth; ``exit`` is null if it leaves at a node.
    """
    handles = trie.select(F.col("handle").alias("_key"), F.struct("node", "above", "depth").alias("_hit"))
    found = waiting.withColumn("_high", F.size("path"))
    for _ in range(longest.bit_length()):
        low, high, hit = F.col("at"), F.col("_high"), F.col("_hit")
        found = found.withColumn("_try", F.when(low < high, _fattest(low, high)))
        found = split_join(found.withColumn("_key", F.get("path", F.col("_try") - 1)), handles, "_key", "left")
        whole = F.get("path", hit["depth"] - 1).eqNullSafe(hit["node"])
        found = found.select(
            *waiting.columns[:-1],
            F.when(hit.isNull(), low).when(whole, hit["depth"]).otherwise(F.greatest(low, hit["above"])).alias("at"),
            F.when(F.col("_try").isNull(), high).when(hit.isNull(), F.col("_try") - 1).when(whole, high).otherwise(0).alias("_high"),
        )
    heads = trie.select(F.col("head").alias("_key"), F.struct("node", "depth", "edge").alias("_exit"))
    found = split_join(found.withColumn("_key", F.get("path", F.col("at"))), heads, "_key", "left")
    shared = F.coalesce(F.size(F.array_intersect("_exit.edge", "path")), F.lit(0))
    return found.select(
        *waiting.columns[:-1], (F.col("at") + F.greatest(shared, F.lit(0))).alias("at"), F.col("_exit.node").alias("exit")
    )


def _cut(trie: DataFrame, cuts: DataFrame) -> DataFrame:
    """``trie`` with new nodes at the depths ``at`` of the edges ``exit``."""
    cuts = cuts.groupBy(F.col("exit").alias("node")).agg(F.collect_set("at").alias("_cuts"))
    above, edge, spoken = F.col("above"), F.col("edge"), F.col("spoken")
    inside = F.filter(F.coalesce("_cuts", F.array().cast("array<int>")), lambda at: (at > above) & (at < F.col("depth")))
    bounds = F.sort_array(F.concat(F.array("above", "depth"), inside))
    pieces = trie.join(cuts, "node", "left").withColumn("_bounds", bounds)
    pieces = pieces.withColumn("_to", F.explode(F.slice("_bounds", F.lit(2), F.size("_bounds"))))
    start = F.get("_bounds", (F.array_position("_bounds", F.col("_to")) - 2).cast("int"))
    pieces = pieces.withColumn("_from", start)
    skipped, length = F.col("_from") - above, F.col("_to") - F.col("_from")
    return _edges(
        pieces.select(
            F.element_at(edge, F.col("_to") - above).alias("node"),
            F.when(skipped == 0, F.col("parent")).otherwise(F.get(edge, skipped - 1)).alias("parent"),
            F.col("_from").alias("above"),
            F.col("_to").alias("depth"),
            F.slice(edge, skipped + 1, length).alias("edge"),
            F.slice(spoken, skipped + 1, length).alias("spoken"),
            F.when(skipped == 0, F.col("spoken_above")).otherwise(F.get(spoken, skipped - 1)).alias("spoken_above"),
        )
    )


def insert(trie: DataFrame, paths: DataFrame) -> DataFrame:
    """``trie`` with the conversations ``paths`` (path, spoken) added; start with ``empty_trie``.

    Every edge has the node it leads to, its parent, the depths of both, and
    the beginnings and word counts on the way.
    """
    waiting = paths.where(F.size("path") > 0).select("path", "spoken", F.lit(0).alias("at"))
    longest = waiting.agg(F.max(F.size("path"))).first()[0] or 0
    while not waiting.isEmpty():
        placed = materialise(_locate(waiting, trie, longest))
        at, size = F.col("at"), F.size("path")
        leaving = placed.where(at < size).withColumn("head", F.get("path", at))
        added = leaving.groupBy("head").agg(F.max(F.struct(size.alias("depth"), "path", "spoken", "at")).alias("_new"))
        edges = added.select("_new.*").select(
            F.element_at("path", -1).alias("node"),
            F.when(at > 0, F.get("path", at - 1)).otherwise(ROOT).alias("parent"),
            at.alias("above"),
            "depth",
            F.slice("path", at + 1, F.col("depth") - at).alias("edge"),
            F.slice("spoken", at + 1, F.col("depth") - at).alias("spoken"),
            F.when(at > 0, F.get("spoken", at - 1)).otherwise(0).alias("spoken_above"),
        )
        edges = materialise(_edges(edges))
        trie = materialise(_cut(trie, placed.where(F.col("exit").isNotNull())).unionByName(edges))
        done = edges.select(F.col("node").alias("_node"))
        rest = leaving.withColumn("_node", F.element_at("path", -1)).join(done, "_node", "left_anti")
        waiting = materialise(rest.select("path", "spoken", "at"))
    return trie


def empty_trie(like: DataFrame) -> DataFrame:
    """A trie without conversations, in the session of ``like``."""
    return like.sparkSession.createDataFrame([], _NODE)


_SUMS = ("n_convs", "n_leaves", "words", "edge_words")


def _subtree_totals(nodes: DataFrame) -> DataFrame:
    """``nodes`` (node, parent, least, and sums) with each column taken over the whole subtree.

    In each round every node adds what the nodes as far below it as all rounds
    so far have reached had gathered, which doubles the reach.
    """
    sums = [F.sum(c).alias(f"_{c}") for c in _SUMS]
    state = materialise(nodes.withColumnRenamed("parent", "_jump"))
    while not state.where(F.col("_jump").isNotNull()).isEmpty():
        below = state.where(F.col("_jump").isNotNull()).groupBy(F.col("_jump").alias("node")).agg(F.min("least").alias("_least"), *sums)
        further = state.select(F.col("node").alias("_jump"), F.col("_jump").alias("_next"))
        more = state.join(below, "node", "left").select(
            "node",
            "_jump",
            F.least("least", "_least").alias("least"),
            *[(F.col(c) + F.coalesce(f"_{c}", F.lit(0))).alias(c) for c in _SUMS],
        )
        state = materialise(split_join(more, further, "_jump", "left").drop("_jump").withColumnRenamed("_next", "_jump"))
    return state.drop("_jump")


def shared_beginnings(known: DataFrame) -> DataFrame:
    """Every distinct beginning of the conversations ``known``, as ``sequences`` gives them.

    Returns ``node`` (its digest; '' for the empty beginning), ``conv_id`` (the
    least conversation that begins so), ``depth``, ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves`` (beginnings below that nothing
    follows, or itself) and ``saved_tokens`` (words that need not be read again
    if each beginning is read once for all its conversations). Without
    conversations there are no rows.
    """
    ends = materialise(
        known.groupBy("node").agg(
            F.min("conv_id").alias("least"), F.count(F.lit(1)).alias("n"), F.first(F.struct("path", "spoken")).alias("_one")
        )
    )
    trie = insert(empty_trie(known), ends.select("_one.*"))
    root = ends.agg(F.count(F.lit(1)).alias("_n")).where("_n > 0")
    root = root.select(
        F.lit(ROOT).alias("node"), F.lit(0).alias("above"), F.lit(0).alias("depth"), F.lit(0).cast("long").alias("spoken_above")
    )
    edges = trie.drop("handle", "head").unionByName(root, allowMissingColumns=True)
    children = trie.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    spoken = F.coalesce(F.try_element_at("_one.spoken", F.lit(-1)), F.lit(0))
    own = ends.select("node", "least", "n", (F.col("n") * spoken).alias("words"))
    edges = materialise(edges.join(children, "node", "left").na.fill(0, ["n_children"]))
    on_edge = F.coalesce(F.try_element_at("spoken", F.lit(-1)) - F.col("spoken_above"), F.lit(0))
    totals = _subtree_totals(
        edges.join(own, "node", "left").select(
            "node",
            "parent",
            "least",
            F.coalesce("n", F.lit(0)).alias("n_convs"),
            (F.col("n_children") == 0).cast("long").alias("n_leaves"),
            F.coalesce("words", F.lit(0)).alias("words"),
            on_edge.alias("edge_words"),
        )
    )
    above = totals.select(F.col("node").alias("parent"), F.col("least").alias("_above_least"))
    whole = split_join(edges.join(totals, "node"), above, "parent", "left")

    # Edges become single beginnings again; the root stands for itself.
    depths = F.when(F.col("depth") == 0, F.array(F.lit(0))).otherwise(F.sequence(F.col("above") + 1, "depth"))
    each = whole.withColumn("_depth", F.explode(depths))
    place = F.col("_depth") - F.col("above")
    before = F.when(place > 1, F.get("spoken", place - 2)).otherwise(F.col("spoken_above"))
    last = F.col("_depth") == F.col("depth")
    return each.select(
        F.when(last, F.col("node")).otherwise(F.get("edge", place - 1)).alias("node"),
        F.col("least").alias("conv_id"),
        F.col("_depth").cast("long").alias("depth"),
        F.when(place > 1, F.col("least")).otherwise(F.col("_above_least")).alias("parent_conv_id"),
        "n_convs",
        F.when(last, F.col("n_children")).otherwise(1).alias("n_children"),
        "n_leaves",
        (F.col("words") - F.col("n_convs") * before - F.col("edge_words") + before - F.col("spoken_above")).alias("saved_tokens"),
    )


NO_IDS = hashlib.sha256().hexdigest()


def _id_digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A digest of each node's ids; they arrive together and in order, and are never held at once."""
    node, digest = None, None
    for batch in batches:
        done = []
        for name, ids in batch.groupby("node", sort=False).conv_id:
            text = ",".join(map(str, ids.tolist()))
            if name == node:
                digest.update(f",{text}".encode())
                continue
            if digest is not None:
                done.append((node, digest.hexdigest()))
            node, digest = name, hashlib.sha256(text.encode())
        yield pd.DataFrame(done, columns=["node", "ends_sha256"])
    if digest is not None:
        yield pd.DataFrame([(node, digest.hexdigest())], columns=["node", "ends_sha256"])


def ending_digests(known: DataFrame) -> DataFrame:
    """(node, ends_sha256): SHA-256 of the ascending ids, joined by commas, of the conversations that end at each node."""
    ends = known.select("node", "conv_id").repartition("node").sortWithinPartitions("node", "conv_id")
    return ends.mapInPandas(_id_digests, "node string, ends_sha256 string")
