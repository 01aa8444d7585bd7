"""Properties: results do not depend on input order or partitioning, and top k
is a prefix of top k+1."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marquee.plans import reports, suite
from marquee.sources.delimited import read_lines
from marquee.plans.delivery import infer_file_types
from marquee.sources.sinks import write_per_key
from marquee.sources.tables import load_tables

from compare import as_bag
from tiny import RATINGS_DAT


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return load_tables(spark, f"{data_root}/sf0.01")


@pytest.mark.parametrize("k", [1, 3, 9])
def test_top_k_is_a_prefix_of_top_k_plus_one(tables, k):
    smaller = reports.top_by_season(*tables, k=k).orderBy("position").collect()
    larger = reports.top_by_season(*tables, k=k + 1).orderBy("position").collect()
    assert smaller == larger[:k]
    best = reports.top_rated_overall(tables[0], tables[2], k=k, threshold=30).orderBy("position").collect()
    best_more = reports.top_rated_overall(tables[0], tables[2], k=k + 1, threshold=30).orderBy("position").collect()
    assert best == best_more[:k]


def test_order_and_partitioning_change_nothing(tables):
    ratings, users, movies = tables
    shuffled = ratings.orderBy(F.rand(seed=3)).repartition(13)
    a = suite.report_suite(ratings, users, movies)
    b = suite.report_suite(shuffled, users.repartition(5), movies.coalesce(1))
    assert as_bag(a.collect()) == as_bag(b.collect())


def test_per_key_sink_writes_every_value(spark, scratch):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], "k string, v int")
    paths = write_per_key(df, "k", ["a", "b", "c"], f"{scratch}/out_", order=[F.col("v")])
    assert [spark.read.option("header", True).csv(p).count() for p in paths] == [2, 1, 0]


def test_type_inference_over_text_files(spark, scratch):
    path = f"{scratch}/ratings.dat"
    with open(path, "w", encoding="utf-8") as f:
        f.write(RATINGS_DAT + "x::1::2.5::99999999999\n")
    got = {r.position: (r.inferred_type, r.n_values) for r in infer_file_types(spark, path).collect()}
    assert got == {0: ("string", 15), 1: ("int", 15), 2: ("double", 14), 3: ("bigint", 14)}
    assert read_lines(spark, path).count() == 15


def test_single_csv_round_trip_keeps_awkward_titles(spark, scratch):
    from marquee.sources.sinks import write_single_csv

    # Made-up titles with quotes, commas, padding, accents and a replacement character.
    titles = ['"Harbor" Nights (1999)', "Ledger, The (2007)", "  Padded (2001) ", "Café Nuit (1992)", "Bad � (1990)", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(titles)], "movie_id long, title string")
    path = f"{scratch}/titles"
    write_single_csv(df, path, order=[F.col("movie_id")])
    back = spark.read.schema("movie_id long, title string").option("header", True).option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
    assert [r.title for r in back.orderBy("movie_id").collect()] == titles
