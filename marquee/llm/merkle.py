"""A Merkle tree over the records of a dataset, with a proof for every record.

Records are leaves in a fixed order. Every ``fanout`` consecutive nodes become
one node above them, first within each group of records (a source, say), then
over the roots of the groups.

The leaves of a group are cut into blocks of ``fanout ** BLOCK_LEVELS``. Each
block builds its own small tree. The blocks then find what lies above them by
a butterfly exchange: in each round, blocks at the same place of neighbouring
nodes swap the digests of these nodes, and each works out the parent for
itself. So all blocks reach the root in as many rounds as the tree has levels
above them, each with its whole proof, and nothing is sent back down. Only one
short row per block takes part, and a group that holds a third of all records
is simply many blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.numbering import number_rows
from marquee.operators.skew import split_join
from marquee.sources.storage import materialise

FANOUT = 3
BLOCK_LEVELS = 7

_PATH = "array<struct<left:string,right:string>>"


def record_digest(*values: Column | str) -> Column:
    """SHA-256 of a record, as lowercase hex text.

    Each value counts as its length in UTF-8 bytes, a colon and itself, a null
    as '-', so that no two records have the same spelling.
    """
    parts = []
    for value in values:
        value = (F.col(value) if isinstance(value, str) else value).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def _joined(digests: Column) -> Column:
    return F.array_join(digests, "")


def fold(leaf: Column | str, path: Column | str) -> Column:
    """The root that ``leaf`` leads to, given the digests beside its ``path``. It differs if the leaf was changed."""
    leaf, path = (F.col(c) if isinstance(c, str) else c for c in (leaf, path))
    return F.aggregate(path, leaf, lambda node, beside: F.sha2(F.concat(beside["left"], node, beside["right"]), 256))


def siblings(path: Column | str) -> Column:
    """All digests beside a path, from leaf to root and left to right, as one text."""
    path = F.col(path) if isinstance(path, str) else path
    return _joined(F.transform(path, lambda beside: F.concat(beside["left"], beside["right"])))


def _quotient(a: Column, b: int) -> Column:
    return F.call_function("div", a, F.lit(b))


def _parents(nodes: Column, fanout: int) -> Column:
    def digest(i: Column) -> Column:
        return F.sha2(F.concat_ws("", *[F.get(nodes, (i * fanout + j).cast("int")) for j in range(fanout)]), 256)

    return F.transform(F.sequence(F.lit(0), _quotient(F.size(nodes) - 1, fanout)), digest)


def _levels(blocks: DataFrame, fanout: int, levels: int) -> DataFrame:
    """``blocks`` with ``_nodes0``, ... : the digests of each level, the leaves first."""
    blocks = blocks.withColumn("_nodes0", F.transform("_leaves", lambda x: x["_leaf"]))
    for level in range(levels):
        below = F.col(f"_nodes{level}")
        # A group that fits into one block ends where one node is left.
        done = (F.col("_blocks") == 1) & (F.size(below) == 1)
        blocks = blocks.withColumn(f"_nodes{level + 1}", F.when(done, below).otherwise(_parents(below, fanout)))
    return blocks


def _local_path(place: Column, fanout: int, levels: int) -> Column:
    """What lies beside the way from leaf ``place`` of a block to the block's root."""
    steps = []
    for level in range(levels):
        nodes, node = F.col(f"_nodes{level}"), _quotient(place, fanout**level)
        first = node - node % fanout
        beside = [F.get(nodes, (first + i).cast("int")) for i in range(fanout)]
        left = F.concat_ws("", *[F.when(node % fanout > i, beside[i]) for i in range(fanout - 1)])
        right = F.concat_ws("", *[F.when(node % fanout < i, beside[i]) for i in range(1, fanout)])
        step = F.struct(left.alias("left"), right.alias("right"))
        steps.append(F.when((F.col("_blocks") > 1) | (F.size(nodes) > 1), step))
    return F.filter(F.array(*steps), lambda step: step.isNotNull()) if steps else F.array().cast(_PATH)


def butterfly(parts: DataFrame, fanout: int = FANOUT) -> DataFrame:
    """Every part of a tree with the tree's root and all digests beside its way there.

    ``parts`` holds one row per part: ``_tree``, ``_at`` (its place from 0),
    ``_parts`` (how many its tree has) and ``_digest``. Returns ``_tree``,
    ``_at``, ``_parts``, ``_digest`` (now the root) and ``_path``.
    """
    most = parts.agg(F.max("_parts")).first()[0] or 0
    parts = parts.withColumn("_path", F.array().cast(_PATH))
    width = 1  # parts below each node of this round
    while width < most:
        last = _quotient(F.col("_parts") - 1, width)
        held = F.col("_parts") - last * width
        rows = parts.withColumn("_node", _quotient(F.col("_at"), width)).withColumn("_seat", F.col("_at") % width)
        # The last node may have fewer parts than its neighbours. These also sit in the empty seats.
        empty = (F.col("_node") == last) & (F.col("_node") % fanout != 0) & (F.col("_seat") + held < width)
        seats = F.when(empty, F.sequence(F.col("_seat"), F.lit(width - 1).cast("long"), held)).otherwise(F.array("_seat"))
        rows = rows.withColumn("_sits", F.explode(seats))
        meeting = Window.partitionBy("_tree", _quotient(F.col("_node"), fanout), "_sits")
        rows = rows.withColumn("_met", F.sort_array(F.collect_list(F.struct("_node", "_digest")).over(meeting)))
        rows = rows.where(F.col("_sits") == F.col("_seat"))
        node, open_ = F.col("_node"), F.col("_parts") > width
        left = _joined(F.transform(F.filter("_met", lambda x: x["_node"] < node), lambda x: x["_digest"]))
        right = _joined(F.transform(F.filter("_met", lambda x: x["_node"] > node), lambda x: x["_digest"]))
        step = F.array(F.struct(left.alias("left"), right.alias("right")))
        parent = F.sha2(_joined(F.transform("_met", lambda x: x["_digest"])), 256)
        parts = rows.select(
            "_tree",
            "_at",
            "_parts",
            F.when(open_, parent).otherwise(F.col("_digest")).alias("_digest"),
            F.when(open_, F.concat("_path", step)).otherwise(F.col("_path")).alias("_path"),
        )
        width *= fanout
    return materialise(parts)


def manifest(
    records: DataFrame,
    group: str,
    order: Sequence[str],
    leaf: str = "leaf",
    fanout: int = FANOUT,
    block_levels: int = BLOCK_LEVELS,
) -> DataFrame:
    """Every record with the root of its group, the root of all and its proof.

    ``records`` holds a digest ``leaf`` for each record and whatever else is to
    be kept, but no long texts. Within a ``group`` leaves stand in ``order``,
    nulls first, equal ones by their digest; groups stand in order of their
    value, null first. Returns the given columns and

    - ``subroot`` and ``root``,
    - ``path``: for each level from the leaf up, the digests on its ``left``
      and ``right`` as text, empty where there are none.

    Given columns of these three names are replaced. An empty table has no rows.
    """
    if fanout < 2 or block_levels < 0:
        raise ValueError("fanout must be at least 2 and block_levels at least 0")
    given = [c for c in records.columns if c not in ("subroot", "root", "path")]
    rows = materialise(
        records.select(
            F.struct(F.col(group)).alias("_tree"), F.struct(*order).alias("_order"), F.col(leaf).alias("_leaf"), F.struct(*given).alias("_kept")
        )
    )
    rows = number_rows(rows, ["_tree", "_order", "_leaf"], "_place")
    trees = rows.groupBy("_tree").agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_n"))
    size = fanout**block_levels
    placed = split_join(rows, trees, "_tree").withColumn("_place", F.col("_place") - F.col("_first"))
    blocks = placed.groupBy(
        "_tree", _quotient(F.col("_place"), size).alias("_at"), (_quotient(F.col("_n") - 1, size) + 1).alias("_blocks")
    ).agg(F.array_sort(F.collect_list(F.struct("_place", "_leaf", "_kept")), lambda a, b: (a["_place"] - b["_place"]).cast("int")).alias("_leaves"))
    blocks = materialise(_levels(blocks, fanout, block_levels))

    top = F.get(F.col(f"_nodes{block_levels}"), F.lit(0))
    above = butterfly(blocks.select("_tree", "_at", F.col("_blocks").alias("_parts"), top.alias("_digest")), fanout)
    roots = number_rows(above.where(F.col("_at") == 0).select("_tree", "_digest"), ["_tree"], "_at")
    shelf = roots.select(F.lit(0).alias("_tree"), "_at", F.lit(trees.count()).cast("long").alias("_parts"), "_digest")
    crown = roots.select(F.col("_tree").alias("_name"), "_at").join(butterfly(shelf, fanout), "_at")

    proofs = split_join(
        above.select("_tree", "_at", F.col("_digest").alias("_subroot"), F.col("_path").alias("_above")),
        crown.select(F.col("_name").alias("_tree"), F.col("_digest").alias("_root"), F.col("_path").alias("_crown")),
        "_tree",
    ).select("_tree", "_at", "_subroot", "_root", F.concat("_above", "_crown").alias("_above"))
    leaves = F.transform(
        "_leaves", lambda x, i: F.struct(x["_kept"].alias("_kept"), _local_path(i, fanout, block_levels).alias("_path"))
    )
    return (
        blocks.join(proofs, ["_tree", "_at"])
        .select("_subroot", "_root", "_above", leaves.alias("_leaves"))
        .select("_subroot", "_root", "_above", F.explode("_leaves").alias("_one"))
        .select(
            *[F.col("_one._kept")[c].alias(c) for c in given],
            F.col("_subroot").alias("subroot"),
            F.col("_root").alias("root"),
            F.concat("_one._path", "_above").alias("path"),
        )
    )
