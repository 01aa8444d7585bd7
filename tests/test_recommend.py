"""Recommendations: unseen, ordered, complete, and better than the average later rating."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from marquee.operators.numbering import number_rows
from marquee.plans.models import DEFAULT_CUTOFF
from marquee.plans.recommend import first_unseen, recommend_unseen_movies
from marquee.sources.tables import read_table


def test_first_unseen_places_match_a_plain_search(spark):
    rng = random.Random(5)
    seen = {u: set(rng.sample(range(12), u)) for u in range(13)}
    rows = [(u, p) for u, places in seen.items() for p in [-1, *places]]
    got = first_unseen(spark.createDataFrame(rows, "user_id long, place long"), 12, 4).collect()
    want = {(u, i + 1, p) for u, s in seen.items() for i, p in enumerate([p for p in range(12) if p not in s][:4])}
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_rows_are_numbered_in_order(spark):
    values = [(i * 37) % 101 for i in range(101)]
    df = spark.createDataFrame([(v,) for v in values], "v long").repartition(5)
    assert sorted((r.v, r.at) for r in number_rows(df, [F.col("v").desc()], "at").collect()) == [(v, 100 - v) for v in range(101)]
    assert number_rows(df.limit(0), ["v"], "at").count() == 0


def test_recommended_movies_are_unseen_and_liked(spark, data_root):
    folder = f"{data_root}/sf0.01"
    ratings, movies = read_table(spark, folder, "ratings"), read_table(spark, folder, "movies")
    got = recommend_unseen_movies(ratings, movies).cache()
    valid = ratings.where("user_id is not null and movie_id is not null and rating between 1 and 5")
    train, later = valid.where(F.col("ts_epoch") < DEFAULT_CUTOFF), valid.where(F.col("ts_epoch") >= DEFAULT_CUTOFF)
    assert got.join(train, ["user_id", "movie_id"], "left_semi").count() == 0
    assert got.join(movies, "movie_id", "left_anti").count() == 0
    assert got.count() == got.select("user_id", "movie_id").distinct().count() == 10 * train.select("user_id").distinct().count()
    falls = got.alias("a").join(got.alias("b"), F.expr("a.user_id = b.user_id and a.position + 1 = b.position"))
    assert falls.where("b.predicted > a.predicted").count() == 0
    liked = later.join(got, ["user_id", "movie_id"], "left_semi").agg(F.avg("rating")).first()[0]
    assert liked >= later.agg(F.avg("rating")).first()[0] + 0.1
