"""Connected components by alternating star contraction.

Every round rewires the edges twice. First each node's larger neighbours are
linked to the least node around it, then each node's smaller neighbours and
the node itself are. Connectivity never changes, paths shrink geometrically
whatever the order of the ids, and the edges settle as stars: one edge from
every node to the least node of its component. Rounds run until nothing
moves, and each is checkpointed, so lineage stays short and a lost executor
costs one round at most. A node with very many neighbours is absorbed by
partial aggregation and by joins that adaptive execution can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.skew import split_join
from marquee.sources.storage import materialise


def _relink(edges: DataFrame) -> DataFrame:
    """One round: ``edges`` (node, low) with node > low, rewired towards the least nodes."""
    both = edges.unionByName(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
    least = both.groupBy("node").agg(F.min("low").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    outward = (
        split_join(both, least, "node")
        .where(F.col("low") > F.col("node"))
        .select(F.col("low").alias("node"), F.col("least").alias("low"))
        .distinct()
    )
    least = outward.groupBy("node").agg(F.min("low").alias("least"))
    inward = split_join(outward, least, "node").select(
        F.explode(
            F.array(
                F.struct(F.col("low").alias("node"), F.col("least").alias("low")),
                F.struct(F.col("node"), F.col("least").alias("low")),
            )
        ).alias("edge")
    )
    return inward.select("edge.*").where(F.col("node") != F.col("low")).distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges``, two columns of ids joined in pairs.

    ``component`` is the least node that can be reached. Repeated edges,
    either direction and edges from a node to itself are fine; pairs with a
    null are ignored.
    """
    a, b = (F.col(f"`{c}`") for c in edges.columns[:2])
    pairs = edges.where(a.isNotNull() & b.isNotNull()).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"))
    pairs = materialise(pairs.distinct())
    stars = pairs.where(F.col("node") != F.col("low"))
    before = None
    while (now := _state(stars)) != before:
        before = now
        stars = materialise(_relink(stars))
    roots = pairs.select(F.explode(F.array("node", "low")).alias("node")).distinct()
    return split_join(roots, stars, "node", "left").select("node", F.coalesce("low", "node").alias("component"))


def user_movie_components(ratings: DataFrame) -> DataFrame:
    """(user_id, component_id) for every distinct non-null user id; the id is the least user id.

    Users are linked when they rated the same movie. Each movie links its
    raters to the least of them, which connects the same users as all pairs
    would.
    """
    seen = ratings.where(F.col("user_id").isNotNull()).select("user_id", "movie_id").distinct()
    first = seen.where(F.col("movie_id").isNotNull()).groupBy("movie_id").agg(F.min("user_id").alias("first_user"))
    links = split_join(seen, first, "movie_id", "left").select("user_id", F.coalesce("first_user", "user_id"))
    return connected_components(links).select(
        F.col("node").alias("user_id"), F.col("component").alias("component_id")
    )
