"""The Merkle tree, compared with one built node by node."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from marquee.llm import merkle


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(nodes, fanout):
    """The root of ``nodes`` and the digests left and right of each one's way there."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, path in enumerate(paths):
            first = at[i] - at[i] % fanout
            path.append(("".join(nodes[first : at[i]]), "".join(nodes[at[i] + 1 : first + fanout])))
            at[i] //= fanout
        nodes = [_hash(*nodes[i : i + fanout]) for i in range(0, len(nodes), fanout)]
    return nodes[0], paths


def test_record_digests_spell_values_out(spark):
    row = spark.createDataFrame([(12, None, "é")], "a long, b string, c string")
    assert row.select(merkle.record_digest("a", "b", "c")).first()[0] == _hash("2:12", "-", "2:é")


@pytest.mark.parametrize("fanout, levels, n", [(3, 0, 1), (3, 0, 8), (3, 1, 41), (3, 2, 100), (2, 1, 23), (4, 0, 70)])
def test_roots_and_proofs_match_a_plain_tree(spark, fanout, levels, n):
    # Half of all records belong to one group; one group has no name.
    rows = [(i if i != 5 else None, ("big", "big", None, "", f"g{i % 7}")[i % 5], _hash(str(i)), "x") for i in range(n)]
    records = spark.createDataFrame(rows, "doc_id long, source string, leaf string, root string").repartition(5)
    found = merkle.manifest(records, "source", ["doc_id"], fanout=fanout, block_levels=levels)
    found = {r.leaf: r for r in found.withColumn("folded", merkle.fold("leaf", "path")).collect()}
    names = sorted({r[1] for r in rows}, key=lambda s: (s is not None, s))
    groups = [sorted((r for r in rows if r[1] == name), key=lambda r: (r[0] is not None, r[0])) for name in names]
    trees = [_tree([r[2] for r in group], fanout) for group in groups]
    root, crown = _tree([top for top, _ in trees], fanout)
    assert len(found) == n
    for group, (top, paths), above in zip(groups, trees, crown):
        for row, path in zip(group, paths):
            got = found[row[2]]
            assert (got.subroot, got.root, got.folded) == (top, root, root)
            assert [tuple(step) for step in got.path] == path + above


def test_a_changed_leaf_does_not_lead_to_the_root(spark):
    records = spark.range(50).select("id", F.lit("a").alias("source"), merkle.record_digest("id").alias("leaf"))
    proofs = merkle.manifest(records, "source", ["id"], block_levels=1)
    assert proofs.where(merkle.fold(merkle.record_digest(F.col("id") + 1), "path") == F.col("root")).count() == 0
    assert merkle.manifest(records.limit(0), "source", ["id"]).count() == 0


def test_repeated_records_each_have_a_proof(spark):
    records = spark.createDataFrame([(1, None, "a" * 64)] * 4, "id long, source string, leaf string")
    proofs = merkle.manifest(records, "source", ["id"], block_levels=0)
    assert proofs.where(merkle.fold("leaf", "path") == F.col("root")).count() == 4
