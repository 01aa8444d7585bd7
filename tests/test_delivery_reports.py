"""Reports per delivery folder: folders never mix, each gets its 24 outputs."""

from __future__ import annotations

import os

from marquee.plans import delivery, suite
from marquee.plans.profiles import enriched_ratings, write_enriched
from marquee.sources.delimited import read_dat_folder

from tiny import MOVIES_DAT, RATINGS_DAT, USERS_DAT, write_dat_folder


def _lines(spark, folders):
    rows = []
    for folder, files in folders.items():
        for name, text in files.items():
            for i, line in enumerate(text.splitlines(), 1):
                rows.append((f"{folder}/{name}", i, line))
    return spark.createDataFrame(rows, "path string, line_no long, line string")


def test_each_delivery_is_its_own_data_set(spark, scratch):
    full = {"users.dat": USERS_DAT, "movies.dat": MOVIES_DAT, "ratings.dat": RATINGS_DAT}
    # The second delivery repeats the first with one more rating of movie 20.
    more = dict(full, **{"ratings.dat": RATINGS_DAT + "2::20::5::951868800\n"})
    lines = _lines(spark, {"land/a": full, "land/b": more})
    got = delivery.report_suite_from_delivery(lines, k=2)
    a = {(r.output, r.movie_id, r.n_ratings) for r in got.where("folder = 'land/a'").collect()}
    b = {(r.output, r.movie_id, r.n_ratings) for r in got.where("folder = 'land/b'").collect()}
    assert (suite.SEASON, 20, 1) in a and (suite.SEASON, 20, 2) in b
    written = delivery.write_delivery_reports(got, os.path.join(scratch, "reports"))
    assert len(written) == 48
    assert sorted(os.listdir(os.path.join(scratch, "reports", "land", "a"))) == sorted(suite.output_names())


def test_delivery_suite_equals_suite_on_the_same_files(spark, scratch):
    folder = os.path.join(scratch, "files")
    os.makedirs(folder)
    write_dat_folder(folder, encoding="utf-8")
    files = {"users.dat": USERS_DAT, "movies.dat": MOVIES_DAT, "ratings.dat": RATINGS_DAT}
    from_lines = delivery.report_suite_from_delivery(_lines(spark, {"land/x": files}), k=3).drop("folder")
    from_files = suite.report_suite(*read_dat_folder(spark, folder), k=3)
    assert sorted(map(tuple, from_lines.collect()), key=str) == sorted(map(tuple, from_files.collect()), key=str)


def test_enriched_table_is_written(spark, scratch):
    folder = os.path.join(scratch, "files")
    os.makedirs(folder)
    write_dat_folder(folder, encoding="utf-8")
    joined = enriched_ratings(*read_dat_folder(spark, folder))
    path = os.path.join(scratch, "enriched")
    write_enriched(joined, path)
    write_enriched(joined, path)
    assert spark.read.parquet(path).count() == 12
