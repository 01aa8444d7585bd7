"""Clean copies of the rating tables, against plain SQL and on rows made up for the tests."""

from __future__ import annotations

import duckdb
import pytest

from marquee import jobs
from marquee.plans import duckdb_sql
from marquee.plans.cleaning import clean_tables
from marquee.schema import GENRES, MOVIES, RATINGS, USERS
from marquee.sources.tables import read_table

from compare import as_bag

CLEAN = {
    "users": """
        SELECT user_id, upper(trim(gender, ' ')) AS gender, age_code, occupation_code, zip
        FROM read_parquet('{path}') WHERE user_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY gender DESC NULLS LAST, age_code DESC NULLS LAST,
                                   occupation_code DESC NULLS LAST, zip DESC NULLS LAST) = 1""",
    "movies": """
        WITH one AS (
          SELECT * FROM read_parquet('{path}') WHERE movie_id IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY title DESC NULLS LAST, genres DESC NULLS LAST) = 1),
        pieces AS (SELECT movie_id, lower(trim(unnest(string_split(genres, '|')), ' ')) AS piece FROM one),
        known AS (
          SELECT movie_id, string_agg(DISTINCT genre, '|' ORDER BY genre) AS genres
          FROM pieces JOIN listed ON lower(genre) = piece GROUP BY movie_id)
        SELECT movie_id, trim(title, ' ') AS title, known.genres FROM one LEFT JOIN known USING (movie_id)""",
    "ratings": """
        SELECT user_id, movie_id, rating, ts_epoch FROM read_parquet('{path}')
        WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND ts_epoch IS NOT NULL AND rating BETWEEN 1 AND 5
        QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts_epoch DESC, rating DESC) = 1""",
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clean_tables_and_their_reports_equal_plain_sql(spark, data_root, scratch, folder):
    got = jobs.clean_report_suite(spark, f"{data_root}/{folder}", scratch)
    con = duckdb.connect()
    con.execute("CREATE TABLE listed (genre VARCHAR)")
    con.executemany("INSERT INTO listed VALUES (?)", [(g,) for g in GENRES])
    for name, sql in CLEAN.items():
        con.execute(f"CREATE TABLE {name} AS " + sql.format(path=f"{data_root}/{folder}/{name}.parquet"))
        assert as_bag(read_table(spark, scratch, name).collect()) == as_bag(con.execute(f"FROM {name}").fetchall()), name
    assert as_bag(got.collect()) == as_bag(con.execute(duckdb_sql("report_suite")).fetchall())


def test_odd_rows_and_repeats(spark):
    ratings = [(1, 1, 5, 10), (1, 1, 4, 10), (1, 1, 3, 9), (1, 1, 9, 99), (1, 2, 3, None), (None, 1, 3, 1), (2, 1, 1, -5)]
    users = [(1, " f ", 1, 1, None), (1, None, 9, 9, "9"), (None, "M", 1, 1, "1"), (2, None, None, None, None)]
    movies = [
        (1, " b ", "sci-fi| DRAMA |drama|Cookery"), (1, "a", "War"), (2, None, None), (3, "\tc", "Cookery|"), (None, "d", "War"),
    ]
    expected = (
        {(1, 1, 5, 10), (2, 1, 1, -5)},
        {(1, "F", 1, 1, None), (2, None, None, None, None)},
        {(1, "a", "War"), (2, None, None), (3, "\tc", None)},
    )
    for copies in (1, 3):
        given = [spark.createDataFrame(rows * copies, s) for rows, s in ((ratings, RATINGS), (users, USERS), (movies, MOVIES))]
        for table, rows in zip(clean_tables(*given), expected):
            assert sorted(map(repr, map(tuple, table.collect()))) == sorted(map(repr, rows))
    genres = clean_tables(*given[:2], spark.createDataFrame(movies[:1], MOVIES))[2].first()["genres"]
    assert genres == "Drama|Sci-Fi"
