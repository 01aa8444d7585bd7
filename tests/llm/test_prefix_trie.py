"""The trie of conversations, compared with plain counts of all their beginnings."""

from __future__ import annotations

import hashlib
import random

import pytest

from marquee.llm import prefix_trie

TURNS = "conv_id long, turn int, role string, text string, node string"


def _plain(conversations):
    """One row for each distinct beginning of ``conversations``, a dict of id to (role, text) pairs."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(conv)
    below = {path: [p for p in members if p and p[:-1] == path] for path in members}
    leaves, saved = {}, {}
    for path in sorted(members, key=len, reverse=True):
        leaves[path] = sum(leaves[p] for p in below[path]) or 1
        words = len(path[-1][1].split()) if path else 0
        saved[path] = sum(saved[p] for p in below[path]) + words * (len(members[path]) - 1)
    return sorted(
        (min(m), len(p), min(members[p[:-1]]) if p else -1, len(m), len(below[p]), leaves[p], saved[p])
        for p, m in members.items()
    )


def _found(known):
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    return sorted(map(tuple, prefix_trie.shared_beginnings(known).select(columns).na.fill(-1).collect()))


@pytest.mark.parametrize("seed, longest, choices", [(1, 4, 2), (2, 17, 2), (3, 40, 1), (4, 6, 5)])
def test_matches_plain_counts_on_made_up_conversations(spark, seed, longest, choices):
    random.seed(seed)
    said = {i: tuple(("user", "so " * random.randrange(choices)) for _ in range(random.randrange(longest))) for i in range(60)}
    said[61] = said[3]
    rows = [(i, at, role, text, "mine") for i, turns in said.items() for at, (role, text) in enumerate(turns)]
    random.shuffle(rows)
    ids = spark.createDataFrame([(i,) for i in said] + [(None,)], "conv_id long")
    assert _found(prefix_trie.sequences(spark.createDataFrame(rows, TURNS), ids)) == _plain(said)


def test_nulls_repeats_and_ties(spark):
    # Made-up turns: null numbers, roles and texts, two turns of one number, a null id, one id above 2**53.
    big = 2**53 + 1
    rows = [(1, None, None, "a b"), (1, 0, "x", None), (big, 0, "x", ""), (big, None, "", "a b"), (None, 0, "x", "y"), (2, 1, "x", "p"), (2, 1, "x", "q")]
    known = prefix_trie.sequences(spark.createDataFrame([(*r, "mine") for r in rows], TURNS))
    first = (("", "a b"), ("x", ""))
    either = [_plain({1: first, big: first, 2: (("x", a), ("x", b))}) for a, b in ("pq", "qp")]
    assert _found(known) in either
    ends = {r.ends_sha256 for r in prefix_trie.ending_digests(known).collect()}
    assert ends == {hashlib.sha256(text.encode()).hexdigest() for text in (f"1,{big}", "2")}


def test_no_conversations(spark):
    known = prefix_trie.sequences(spark.createDataFrame([], TURNS))
    assert prefix_trie.shared_beginnings(known).count() == prefix_trie.ending_digests(known).count() == 0
    silent = spark.createDataFrame([(7,), (5,)], "conv_id long")
    assert _found(prefix_trie.sequences(spark.createDataFrame([], TURNS), silent)) == [(5, 0, -1, 2, 0, 1, 0)]
