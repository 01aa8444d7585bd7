"""Reports and trends that are kept current with each delivery. Small tables are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from marquee.plans import refresh, trending
from marquee.plans.suite import AGE_BAND, GENRE_PREFIX, MALE, last_counts, movie_profile, output_names, report_suite
from marquee.plans.suite import suite_from_profile
from marquee.schema import MOVIES, RATING_FEED, RATINGS, USERS
from marquee.sources.runs import read_parts
from marquee.sources.tables import load_tables, read_table

from compare import as_bag


def _places(reports):
    return {(r.output, r.movie_id, r.title): r.position or r["rank"] for r in reports.collect()}


def test_changes_lead_from_the_first_reports_to_the_last(spark, data_root, scratch, monkeypatch):
    folder = f"{data_root}/sf0.01"
    ratings, users, movies = load_tables(spark, folder)
    feed = read_table(spark, folder, "rating_feed").where("delivered_on < '2024-11-25'")
    half = feed.where("delivered_on < '2024-11-21'")
    refresh.refresh_reports_daily(ratings, users, movies, half, scratch)
    # Stop after the day's rows and changes are written, but before it counts as done.
    with monkeypatch.context() as stopped:
        stopped.setattr(refresh, "write_suite", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            refresh.refresh_reports_daily(ratings, users, movies, feed, scratch)
    changes = refresh.refresh_reports_daily(ratings, users, movies, feed, scratch).collect()
    places = _places(report_suite(ratings, users, movies))
    for day in [row[0] for row in feed.select("delivered_on").distinct().orderBy("delivered_on").collect()]:
        for r in [r for r in changes if r.delivered_on == day]:
            key = (r.output, r.movie_id, r.title)
            assert places.pop(key, None) == r.place_before != r.place_after
            if r.place_after is not None:
                places[key] = r.place_after
        if day in (dt.date(2024, 11, 20), dt.date(2024, 11, 24)):
            added = feed.where(F.col("delivered_on") <= F.lit(day)).drop("delivered_on")
            assert places == _places(report_suite(ratings.unionByName(added), users, movies)), day
    assert sorted(os.listdir(f"{scratch}/reports")) == sorted(output_names())
    held = read_parts(spark, f"{scratch}/ratings", "delivered_on", RATING_FEED).drop("delivered_on")
    assert as_bag(held.collect()) == as_bag(ratings.unionByName(feed.drop("delivered_on")).collect())


@pytest.mark.parametrize("k", [0, 1, 2, 3, 9])
def test_lists_after_a_delivery_need_only_movies_that_reach_their_last_places(spark, k):
    users = spark.createDataFrame([(1, "M", 18, 7, "1"), (1, "M", 18, 7, "1"), (2, "F", 25, 7, "2"), (None, "M", 18, 7, "3")], USERS)
    # Movie 2 comes twice, movie 3 with two titles; movies 4 and 5 tie.
    titles = [(1, "A", "Drama"), (2, "B", "Drama|Drama"), (2, "B", "Drama"), (3, None, "Drama"), (3, "C", None), (4, "D", "Drama"), (5, "E", "Drama")]
    movies = spark.createDataFrame([*titles, (None, "F", "Drama")], MOVIES)
    rated = lambda counts: [(user, movie, 5, 0) for movie, n in counts.items() for user in (1, 2, None)[: 1 + n % 3] for _ in range(n)]
    before, added = (spark.createDataFrame(rated(n), RATINGS) for n in ({1: 7, 2: 1, 3: 3, 4: 2, 5: 2, None: 9}, {4: 1, 5: 7, 3: 1}))
    first, after = (movie_profile(r, users) for r in (before, before.unionByName(added)))
    least = last_counts(suite_from_profile(first, movies, k), k)
    if k == 2:
        assert [least[name] for name in (AGE_BAND, MALE, GENRE_PREFIX + "Drama")] == [6, 6, 9]
    with_least = suite_from_profile(after, movies, k, threshold=0, least=least)
    assert as_bag(with_least.collect()) == as_bag(suite_from_profile(after, movies, k, threshold=0).collect())


def _feed(spark, rows):
    return spark.createDataFrame([(dt.date(2024, 1, day), 1, movie, 5, 0) for day, movie in rows], RATING_FEED)


def test_trends_fade_and_go_on_from_the_last_day(spark, scratch):
    rows = [(1, 7), (1, 7), (1, 8), (1, None), (8, 8), (9, None), (22, 9), (22, 9)]
    expected = [
        (1, 1, 7, 2.0), (1, 2, 8, 1.0),
        (8, 1, 8, 1.5), (8, 2, 7, 1.0),
        (9, 1, 8, 1.5 * 0.5 ** (1 / 7)), (9, 2, 7, 0.5 ** (1 / 7)),
        (22, 1, 9, 2.0), (22, 2, 8, 0.375),
    ]
    for name, runs in {"once": [22], "daily": [1, 8, 9, 22, 22]}.items():
        for last in runs:
            feed = _feed(spark, [r for r in rows if r[0] <= last])
            got = trending.trending_movies_by_day(feed, f"{scratch}/{name}", k=2).orderBy("delivered_on", "position").collect()
        assert [(r.delivered_on.day, r.position, r.movie_id) for r in got] == [e[:3] for e in expected]
        assert [r.score for r in got] == pytest.approx([e[3] for e in expected])


def test_long_backlogs_and_ties(spark, scratch):
    # With so short a half-life the days are worked off in several batches.
    feed = _feed(spark, [(1, 4), (1, 3), (15, 5), (30, 3), (30, 4)])
    got = trending.trending_movies_by_day(feed, scratch, k=1, half_life=0.1).orderBy("delivered_on").collect()
    assert [(r.delivered_on.day, r.movie_id, r.score) for r in got] == [(1, 3, 1.0), (15, 5, 1.0), (30, 3, 1.0)]
    assert trending.trending_movies_by_day(_feed(spark, []), f"{scratch}/none").count() == 0
