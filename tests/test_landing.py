"""Parsing delivered lines: accepted rows, rejection reasons and reruns."""

from __future__ import annotations

import os

from marquee.plans import delivery
from marquee.sources import landing
from marquee.sources.delimited import read_lines

# Made-up delivered lines, one per defect the parser must tell apart.
LINES = [
    ("in/d1/users.dat", 1, "1::F::18::4::01234"),
    ("in/d1/users.dat", 2, ""),
    ("in/d1/users.dat", 3, "   "),
    ("in/d1/users.dat", 4, "2::M::18::4"),
    ("in/d1/users.dat", 5, "x3::M::18::4::0"),
    ("in/d1/users.dat", 6, "4:: F::25::7::00501\r"),
    ("in/d1/users.dat", 7, "5::M::99999999999::4::0"),
    ("in/d1/users.dat", 8, "::::::::"),
    ("in/d1/users.dat", 9, "6::M:: 18::4::0"),
    ("in/d1/ratings.dat", 1, "UserID::MovieID::Rating::Timestamp"),
    ("in/d1/ratings.dat", 2, "1::10::5::951868800"),
    ("in/d1/ratings.dat", 3, "1::10::-1::-5"),
    ("in/d1/ratings.dat", 4, "1::10::5::951868800::extra"),
    ("in/d1/ratings.dat", 5, "1::10::5::951868800\r\r"),
    ("in/d1/movies.dat", 1, '10::"Harbor:: The" (1990)::Drama'),
    ("in/d1/movies.dat", 2, "11::Caf� (1991)::"),
    ("in/d2/movies.dat", 1, "12::Alder (1992)::Action"),
    ("in/d2/notes.txt", 1, "not a delivered file"),
]

EXPECTED_REASONS = {
    ("in/d1/users.dat", 2): "blank",
    ("in/d1/users.dat", 3): "blank",
    ("in/d1/users.dat", 4): "field_count",
    ("in/d1/users.dat", 5): "bad_integer",
    ("in/d1/users.dat", 7): "bad_integer",
    ("in/d1/users.dat", 9): "bad_integer",
    ("in/d1/ratings.dat", 1): "bad_integer",
    ("in/d1/ratings.dat", 4): "field_count",
    ("in/d1/ratings.dat", 5): "bad_integer",
    ("in/d1/movies.dat", 1): "field_count",
}


def lines_df(spark):
    return spark.createDataFrame(LINES, "path string, line_no long, line string")


def test_quarantine_reasons(spark):
    got = {(r.path, r.line_no): r.reason for r in landing.quarantine(lines_df(spark)).collect()}
    assert got == EXPECTED_REASONS


def test_accepted_rows_keep_fields_byte_for_byte(spark):
    users = {r.line_no: r for r in landing.load_delivered(lines_df(spark), "users.dat").collect()}
    assert sorted(users) == [1, 6, 8]
    assert users[1].zip == "01234" and users[1].age_code == 18
    assert users[6].gender == " F" and users[6].zip == "00501"
    assert users[8].user_id is None and users[8].gender is None
    ratings = {r.line_no: r for r in landing.load_delivered(lines_df(spark), "ratings.dat").collect()}
    assert sorted(ratings) == [2, 3]
    assert (ratings[3].rating, ratings[3].ts_epoch) == (-1, -5)
    movies = landing.load_delivered(lines_df(spark), "movies.dat").collect()
    assert {(m.path, m.movie_id, m.title, m.genres) for m in movies} == {
        ("in/d1/movies.dat", 11, "Caf� (1991)", None),
        ("in/d2/movies.dat", 12, "Alder (1992)", "Action"),
    }


def test_every_line_is_accepted_or_quarantined(spark):
    counts = {r.path: r for r in landing.validation_counts(lines_df(spark)).collect()}
    assert "in/d2/notes.txt" not in counts
    assert counts["in/d1/users.dat"].n_lines == 9
    assert counts["in/d1/users.dat"].n_accepted == 3
    assert all(r.n_lines == r.n_accepted + r.n_rejected for r in counts.values())


def test_store_delivery_rerun_replaces_rows(spark, scratch):
    out = os.path.join(scratch, "tables")
    for _ in range(2):
        delivery.store_delivery(lines_df(spark), out)
    assert spark.read.parquet(f"{out}/users").count() == 3
    assert spark.read.parquet(f"{out}/quarantine").count() == len(EXPECTED_REASONS)
    only_d2 = lines_df(spark).where("path LIKE 'in/d2/%'")
    delivery.store_delivery(only_d2, out)
    assert spark.read.parquet(f"{out}/movies").count() == 2


def test_corrected_delivery_leaves_no_old_rows(spark, scratch):
    out = os.path.join(scratch, "tables")

    def deliver(line):
        # A made-up delivery of one line.
        rows = [("in/d 1/users.dat", 1, line)]
        delivery.store_delivery(spark.createDataFrame(rows, "path string, line_no long, line string"), out)
        stored = spark.read.schema("line_no long, folder string")
        return [stored.parquet(f"{out}/{name}").count() for name in ("users", "quarantine")]

    assert deliver("1::F::18::4::01234") == [1, 0]
    assert deliver("one::F::18::4::01234") == [0, 1]
    assert deliver("1::F::18::4::01234") == [1, 0]


def test_folder_is_the_path_up_to_the_last_slash(spark):
    from pyspark.sql import functions as F

    got = {r[0] for r in lines_df(spark).select(landing.folder_of(F.col("path"))).collect()}
    assert got == {"in/d1", "in/d2"}


def test_text_files_get_line_numbers(spark, scratch):
    path = os.path.join(scratch, "ratings.dat")
    with open(path, "w", encoding="utf-8") as f:
        f.write("".join(f"{i}::10::5::{i}\n" for i in range(1, 501)))
    rows = read_lines(spark, path).collect()
    assert sorted(r.line_no for r in rows) == list(range(1, 501))
    assert all(r.line.startswith(f"{r.line_no}::") for r in rows)


def test_line_numbers_stay_in_order_across_input_splits(spark, scratch):
    path = os.path.join(scratch, "big_ratings.dat")
    with open(path, "w", encoding="utf-8") as f:
        f.write("".join(f"{i}::{i % 97}::{i % 5 + 1}::{1000 + i}\n" for i in range(1, 20001)))
    # Small splits so one file is read by many tasks.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        lines = read_lines(spark, path)
        assert lines.rdd.getNumPartitions() > 4
        rows = lines.collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(r.line_no for r in rows) == list(range(1, 20001))
    assert all(r.line.startswith(f"{r.line_no}::") for r in rows)
