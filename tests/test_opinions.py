"""Lasting shifts of a movie's mean score and overlapping raters, compared with plain searches."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from marquee.operators.frequent_sets import least_count, top_sets
from marquee.operators.runs import cut_into_runs
from marquee.plans.lockstep import _near_spans, _span, lockstep_raters, with_company
from marquee.plans.opinions import rating_shifts_per_movie

RATINGS = "user_id long, movie_id long, rating int, ts_epoch long"


def _all_cuts(months, penalty):
    """The best starts of runs over ``months``, lists of scores, by trying every way to cut."""
    def error(scores):
        return sum((x - Fraction(sum(scores), len(scores))) ** 2 for x in scores)

    ways = []
    for n in range(len(months)):
        for cuts in combinations(range(1, len(months)), n):
            bounds = [0, *cuts, len(months)]
            parts = [sum(months[a:b], []) for a, b in zip(bounds, bounds[1:])]
            ways.append((sum(map(error, parts)) + penalty * n, n, (0, *cuts)))
    return list(min(ways)[2])


@pytest.mark.parametrize("penalty", [0, 2, 15])
def test_runs_are_the_best_of_all_cuts(penalty):
    random.seed(penalty)
    for _ in range(60):
        months = [[random.randint(1, 5) for _ in range(random.randint(1, 9))] for _ in range(random.randint(1, 8))]
        n, total, squares = ([sum(x**p for x in m) for m in months] for p in (0, 1, 2))
        assert cut_into_runs(n, total, squares, penalty) == _all_cuts(months, penalty)


def test_ties_go_to_the_earliest_start():
    assert cut_into_runs([4, 2, 4], [4, 6, 20], [4, 18, 100], 5) == _all_cuts([[1] * 4, [3] * 2, [5] * 4], 5)


def test_a_planted_shift_is_found_and_steady_movies_are_not(spark):
    month = lambda i: int(dt.datetime(2023, 1 + i, 5, tzinfo=dt.timezone.utc).timestamp())
    rows = [(u, 1, 5 if i < 6 else 1, month(i)) for i in range(12) for u in range(10)]
    rows += [(u, 2, 2 + u % 3, month(i)) for i in range(12) for u in range(10)]
    # Rows that do not count: no time, no movie, scores out of range, a time that no calendar holds.
    rows += [(1, 2, 1, None), (1, None, 1, 0), (1, 2, 50, month(3)), (1, 2, None, month(3)), (1, 2, 1, 2**62)]
    found = rating_shifts_per_movie(spark.createDataFrame(rows, RATINGS)).collect()
    assert [(r.movie_id, r.mean_before, r.mean_after) for r in found] == [(1, 5.0, 1.0)]
    assert found[0].shift_month.timestamp() == dt.datetime(2023, 7, 1, tzinfo=dt.timezone.utc).timestamp()


@pytest.mark.parametrize("items, baskets, share", [(25, 40, 0.5), (9, 200, 0.4), (5, 3, 0.6), (3, 9, 0.9)])
def test_top_sets_are_those_of_a_full_count(spark, items, baskets, share):
    random.seed(items)
    held = {b: sorted(i * i for i in range(items) if random.random() < share) for b in range(baskets)}
    want = Counter()
    for size in (2, 3, 4):
        counts = Counter(c for items in held.values() for c in combinations(items, size))
        best = sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:6]
        want.update((size, i + 1, c, n) for i, (c, n) in enumerate(best))
    pairs = [(b, i) for b, items in held.items() for i in items]
    df = spark.createDataFrame(pairs + pairs[:5] + [(None, 1), (1, None)], "basket long, item long")
    assert Counter((r.size, r.position, tuple(r["items"]), r.n) for r in top_sets(df, 6, 4).collect()) == want


@pytest.mark.parametrize("seconds", [0, 1, 7])
def test_close_times_share_a_span_and_few_rows_have_two(spark, seconds):
    times = [*range(-200, 200), 2**63 - 1, 2**63 - 2, -(2**63)]
    df = spark.createDataFrame([(t,) for t in times], "ts_epoch long")
    rows = df.select("ts_epoch", _span(F.col("ts_epoch"), seconds).alias("at"), _near_spans(seconds).alias("near")).collect()
    assert all(a.at in b.near for a in rows for b in rows if abs(a.ts_epoch - b.ts_epoch) <= seconds)
    assert sum(len(r.near) for r in rows) <= 1.6 * len(rows)


def test_users_in_lockstep_are_found_and_ordinary_ones_are_not(spark):
    # Made-up users: 1 to 3 are a ring; everyone rates movie 8 at one absurd time; 50 and 51 agree twice only.
    rows = [(u, m, 5, 1000 * m + 100 * u) for u in (1, 2, 3) for m in (1, 2, 8)]
    rows += [(u, 8, 5, 0) for u in range(1, 60)] + [(u, 100 + u, 5, 0) for u in range(1, 60)]
    rows += [(50, 1, 3, 10**9), (51, 1, 3, 10**9 + 300)] + rows[:5] + [(None, 1, 5, 0), (4, 1, None, 0)]
    got = lockstep_raters(spark.createDataFrame(rows, RATINGS)).collect()
    assert {tuple(r) for r in got} == {(1, 2, 3), (1, 3, 3), (2, 3, 3)}


def test_only_ratings_with_company_are_kept(spark):
    # Made-up times at both sides of the borders of spans, and at the ends of the range.
    ends = [(1, 1, 5, 2**63 - 1), (2, 1, 5, 2**63 - 300), (3, 1, 5, -(2**63)), (4, 1, 5, -(2**63) + 301)]
    near = [(1, 2, 5, 29_990), (2, 2, 5, 30_290), (1, 3, 5, -30_100), (2, 3, 5, -29_900), (1, 4, 5, -150), (2, 4, 5, 150)]
    alone = [(1, 5, 5, 29_990), (2, 5, 5, 30_291), (1, 6, 5, 0), (2, 6, 4, 0), (3, 7, 5, 0)]
    rows = spark.createDataFrame((ends + near + alone) * 2, RATINGS)
    assert sorted(map(tuple, with_company(rows, 300).collect())) == sorted(ends[:2] + near)


@pytest.mark.parametrize("seconds, least", [(0, 1), (30, 2), (300, 3)])
def test_lockstep_is_that_of_comparing_all_ratings(spark, seconds, least):
    random.seed(seconds)
    pick = lambda values: random.choice([*values, None]) if random.random() < 0.1 else random.choice(values)
    # Made-up ratings, many at nearly the same time, some repeated or with nulls.
    rows = [(pick(range(12)), pick(range(9)), pick([4, 5]), pick(range(0, 60_000, 75))) for _ in range(1500)]
    rows += rows[:200] + [(None,) * 4]
    whole = sorted({r for r in rows if None not in r})
    agreed = {(a[0], b[0], a[1]) for a in whole for b in whole if a[0] < b[0] and a[1:3] == b[1:3] and abs(a[3] - b[3]) <= seconds}
    counts = Counter(pair[:2] for pair in agreed)
    got = lockstep_raters(spark.createDataFrame(rows, RATINGS), seconds, least).collect()
    assert sorted(map(tuple, got)) == sorted((*pair, n) for pair, n in counts.items() if n >= least)


def test_top_sets_of_separate_groups_have_a_bound(spark):
    # Made-up groups of 12 baskets that share no item with each other, so the most frequent items of all are in no common set.
    rows = [(g * 100 + b, g * 100 + i) for g in range(30) for b in range(12) for i in range(6) if i == 0 or b < 10]
    pairs = spark.createDataFrame(rows, "basket long, item long")
    items = pairs.groupBy("item").count().withColumnRenamed("count", "n")
    assert least_count(pairs, items, 10, 4) == 10
    best = [(r.position, r["items"], r.n) for r in top_sets(pairs, 2, 4).where("size = 4").collect()]
    assert sorted(best) == [(1, [0, 1, 2, 3], 10), (2, [0, 1, 2, 4], 10)]
    assert top_sets(pairs, 2, 4, sent=0).exceptAll(top_sets(pairs, 2, 4)).count() == 0
