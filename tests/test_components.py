"""Connected components against a union-find over the same edges."""

from __future__ import annotations

import random

import pytest

from marquee.operators.graph import user_movie_components
from marquee.sources.tables import read_table


def _by_hand(edges, users):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, m in edges:
        a, b = find(("u", u)), find(("m", m))
        if a != b:
            parent[a] = b
    groups = {}
    for u in users:
        groups.setdefault(find(("u", u)), []).append(u)
    return {u: min(members) for members in groups.values() for u in members}


def _check(spark, ratings):
    rows = ratings.collect()
    edges = [(r.user_id, r.movie_id) for r in rows if r.user_id is not None and r.movie_id is not None]
    users = {r.user_id for r in rows if r.user_id is not None}
    got = {r.user_id: r.component_id for r in user_movie_components(ratings).collect()}
    assert got == _by_hand(edges, users)


def test_chain_isolated_users_and_nulls(spark):
    # Made-up graph: a long chain through movies, two isolated users and null ids.
    chain = [(u, 1000 + u) for u in range(1, 40)] + [(u + 1, 1000 + u) for u in range(1, 40)]
    odd = [(100, None), (101, None), (None, 5000), (102, 5001), (103, 5001), (102, 5001)]
    rows = [(u, m, 3, 0) for u, m in chain + odd]
    ratings = spark.createDataFrame(rows, "user_id long, movie_id long, rating int, ts_epoch long")
    _check(spark, ratings)


def _chain(ids):
    return [(u, m) for m, pair in enumerate(zip(ids, ids[1:])) for u in pair]


@pytest.mark.parametrize("order", ["least at both ends", "random"])
def test_long_chains_settle(spark, order):
    # Made-up chains of 300 users, in orders where labels travel far.
    ids = [1, *range(3, 301), 2]
    if order == "random":
        random.Random(5).shuffle(ids)
    rows = [(u, m, 3, 0) for u, m in _chain(ids)]
    _check(spark, spark.createDataFrame(rows, "user_id long, movie_id long, rating int, ts_epoch long"))


def test_given_table(spark, data_root):
    _check(spark, read_table(spark, f"{data_root}/sf0.001", "ratings"))


def test_given_table_with_odd_rows(spark, data_root):
    _check(spark, read_table(spark, f"{data_root}/odd", "ratings"))
