"""The command line runs the suite from text files and any job from Parquet tables."""

from __future__ import annotations

import os

from marquee.__main__ import main
from marquee.plans import suite

from tiny import write_dat_folder


def test_suite_from_text_files(spark, scratch):
    folder = os.path.join(scratch, "in")
    os.makedirs(folder)
    write_dat_folder(folder)
    out = os.path.join(scratch, "out")
    main(["suite", "3", folder, out, "--encoding", "ISO-8859-1"])
    assert sorted(os.listdir(out)) == sorted(suite.output_names())
    titles = spark.read.option("header", True).csv(f"{out}/{suite.GENRE_PREFIX}Children's").select("Title").collect()
    assert [r.Title for r in titles] == ["Café Nuit (1992)"]


def test_query_writes_parquet(spark, data_root, scratch):
    out = os.path.join(scratch, "seasons")
    main(["query", "ratings_per_season", f"{data_root}/sf0.001", out])
    assert spark.read.parquet(out).count() == 4


def test_strict_suite_quarantines_bad_lines(spark, scratch):
    folder = os.path.join(scratch, "in")
    os.makedirs(folder)
    write_dat_folder(folder, encoding="utf-8")
    # A made-up malformed line: a surplus field.
    with open(os.path.join(folder, "ratings.dat"), "a", encoding="utf-8") as f:
        f.write("1::10::5::951868800::extra\n")
    out = os.path.join(scratch, "out")
    main(["suite", "3", folder, out, "--strict"])
    rejected = spark.read.parquet(f"{out}/quarantine").collect()
    assert [(r.line_no, r.reason) for r in rejected] == [(15, "field_count")]
    assert set(suite.output_names()) <= set(os.listdir(out))


def test_strict_suite_reads_the_given_encoding(spark, scratch):
    # Made-up line with an accented title in Latin-1.
    with open(f"{scratch}/movies.dat", "wb") as f:
        f.write("1::Caf\xe9 (2001)::Drama\n".encode("latin-1"))
    from marquee.sources.delimited import read_lines

    assert [r.line for r in read_lines(spark, f"{scratch}/*.dat", "ISO-8859-1").collect()] == ["1::Caf\xe9 (2001)::Drama"]
