"""Merging deliveries into the standing tables, and reading files with inferred types. All rows are made up."""

from __future__ import annotations

import os

from pyspark.sql import types as T

from marquee import jobs
from marquee.plans import suite
from marquee.plans.delivery import load_delivered_inferred, write_inferred
from marquee.plans.merging import merge_deliveries
from marquee.schema import RATINGS
from marquee.sources.runs import newest_run, read_parts
from marquee.sources.storage import stored
from marquee.sources.tables import read_table

from compare import as_bag

LINES = [
    ("in/d1/users.dat", 1, "1::M::25::7::00501"),
    ("in/d1/users.dat", 2, "1::F::25::7::00501"),
    ("in/d0/users.dat", 9, "1::X::25::7::00501"),
    ("in/d1/users.dat", 3, "::F::18::1::9"),
    ("in/d1/movies.dat", 1, "10::New::Drama"),
    ("in/d1/movies.dat", 2, "bad line"),
    ("in/d1/ratings.dat", 1, "1::10::5::0"),
    ("in/d1/ratings.dat", 2, "1::10::5::0"),
]


def _tables(spark):
    return (
        spark.createDataFrame([(2, 10, 3, 0)], "user_id long, movie_id long, rating int, ts_epoch long"),
        spark.createDataFrame(
            [(1, "M", 1, 1, "0"), (1, "M", 1, 1, "0"), (2, "F", 1, 1, "0"), (None, "F", 1, 1, "0")],
            "user_id long, gender string, age_code int, occupation_code int, zip string",
        ),
        spark.createDataFrame([(10, "Old", "War"), (11, "Kept", None)], "movie_id long, title string, genres string"),
    )


def _lines(spark):
    return spark.createDataFrame(LINES, "path string, line_no long, line string")


def test_delivered_rows_replace_standing_ones_once(spark):
    once = merge_deliveries(*_tables(spark), _lines(spark))
    ratings, users, movies = once
    assert sorted(r.rating for r in ratings.collect()) == [3, 5, 5]
    assert sorted((r.user_id or 0, r.gender) for r in users.collect()) == [(0, "F"), (0, "F"), (1, "F"), (2, "F")]
    assert sorted((r.movie_id, r.title) for r in movies.collect()) == [(10, "New"), (11, "Kept")]
    for before, after in zip(once, merge_deliveries(*once, _lines(spark))):
        assert before.exceptAll(after.select(before.columns)).count() == 0 and before.count() == after.count()


def test_fields_take_the_types_of_their_file(spark, scratch):
    rows = [("a/x.dat", 1, "1::2.5::b\r"), ("a/x.dat", 2, ""), ("a/x.dat", 3, "-7::"), ("b/x.dat", 1, "t")]
    lines = spark.createDataFrame(rows, "path string, line_no long, line string")
    got = {tuple(r) for r in load_delivered_inferred(lines).collect()}
    assert got == {
        ("a/x.dat", 1, 0, "int", 1, None, None),
        ("a/x.dat", 1, 1, "double", None, 2.5, None),
        ("a/x.dat", 1, 2, "string", None, None, "b"),
        ("a/x.dat", 3, 0, "int", -7, None, None),
        ("a/x.dat", 3, 1, "double", None, None, None),
        ("a/x.dat", 3, 2, "string", None, None, None),
        ("b/x.dat", 1, 0, "string", None, None, "t"),
    }
    write_inferred(lines, scratch)
    write_inferred(lines, scratch)
    table = spark.read.parquet(newest_run(spark, f"{scratch}/a/x.dat"))
    assert table.dtypes[2][1] == "double" and table.count() == 2


def test_jobs_write_tables_and_streams_continue(spark, scratch):
    folder = f"{scratch}/tables"
    for name, table in zip(("ratings", "users", "movies"), _tables(spark)):
        stored(table, f"{folder}/{name}.parquet")
    stored(_lines(spark), f"{folder}/landing_lines.parquet")
    jobs.merge_deliveries_and_report(spark, folder, f"{scratch}/merged")
    assert sorted(os.listdir(f"{scratch}/merged/reports")) == sorted(suite.output_names())
    assert read_table(spark, f"{scratch}/merged", "ratings").count() == 3
    state = f"{scratch}/state"
    assert [r.n_ratings for r in jobs.stream_season_counts(spark, folder, state).collect()] == [1]
    _tables(spark)[0].write.mode("append").parquet(f"{folder}/ratings.parquet")
    assert [r.n_ratings for r in jobs.stream_season_counts(spark, folder, state).collect()] == [2]


def _store_tables(spark, folder, lines=LINES):
    for name, table in zip(("ratings", "users", "movies"), _tables(spark)):
        stored(table, f"{folder}/{name}.parquet")
    stored(spark.createDataFrame(lines, "path string, line_no long, line string"), f"{folder}/landing_lines.parquet")
    return folder


def test_merging_again_into_the_same_tables_changes_nothing(spark, scratch):
    folder, store = _store_tables(spark, f"{scratch}/tables"), f"{scratch}/merged"
    names = ("ratings", "users", "movies")
    first = as_bag(jobs.merge_deliveries_and_report(spark, folder, store).collect())
    held = [as_bag(read_table(spark, store, name).collect()) for name in names]
    # Once more from the given tables, then from the merged ones, which the job replaces.
    stored(_lines(spark), f"{store}/landing_lines.parquet")
    for source in (folder, store, store):
        assert as_bag(jobs.merge_deliveries_and_report(spark, source, store).collect()) == first
        assert [as_bag(read_table(spark, store, name).collect()) for name in names] == held


def test_every_loading_job_can_run_again_into_its_store(spark, scratch):
    folder = _store_tables(spark, f"{scratch}/tables")
    for name in (
        "load_delivered_ratings", "load_delivered_users", "load_delivered_movies", "quarantine_delivered_lines",
        "load_delivered_inferred", "report_suite_from_delivery", "enriched_ratings", "latest_rating_per_user_movie",
    ):
        job, store = getattr(jobs, name), f"{scratch}/{name}"
        assert as_bag(job(spark, folder, store).collect()) == as_bag(job(spark, folder, store).collect()), name


def test_a_delivery_replaces_its_earlier_rows_and_no_others(spark, scratch):
    schema = T.StructType([T.StructField("path", T.StringType()), T.StructField("line_no", T.LongType()), *RATINGS])
    rejected = T.StructType([T.StructField(c, T.StringType()) for c in ("path", "line", "reason")])
    runs = [
        [("d1/ratings.dat", 1, "1::1::5::0"), ("d1/ratings.dat", 2, "bad"), ("d2/ratings.dat", 1, "2::2::4::0")],
        [("d1/ratings.dat", 1, "1::1::3::0"), ("d1/users.dat", 1, "bad")],
        [("d2/users.dat", 1, "worse")],
    ]
    found = []
    for i, lines in enumerate(runs):
        folder = _store_tables(spark, f"{scratch}/{i}", lines)
        jobs.load_delivered_ratings(spark, folder, f"{scratch}/store")
        jobs.load_delivered_users(spark, folder, f"{scratch}/store")
        ratings = read_parts(spark, f"{scratch}/store/ratings", "path", schema).collect()
        bad = read_parts(spark, f"{scratch}/store/quarantine", "path", rejected).collect()
        found.append((sorted((r.path[:2], r.rating) for r in ratings), sorted((r.path, r.line) for r in bad)))
    assert found == [
        ([("d1", 5), ("d2", 4)], [("d1/ratings.dat", "bad")]),
        ([("d1", 3), ("d2", 4)], [("d1/users.dat", "bad")]),
        ([("d1", 3)], [("d1/users.dat", "bad"), ("d2/users.dat", "worse")]),
    ]
