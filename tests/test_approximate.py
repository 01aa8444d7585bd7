"""Sketch-based answers stay within their stated bounds of the exact answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from marquee.plans import approximate
from marquee.sources.tables import load_tables, read_table

from compare import duckdb_rows

FOLDERS = ("sf0.01", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_raters_within_five_percent(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    got = {r.movie_id: r.n_users_est for r in approximate.approx_distinct_raters_per_movie(read_table(spark, path, "ratings")).collect()}
    _, exact = duckdb_rows(path, "SELECT movie_id, count(DISTINCT user_id) FROM ratings WHERE movie_id IS NOT NULL GROUP BY 1")
    assert set(got) == {m for m, _ in exact}
    for movie, n in exact:
        assert abs(got[movie] - n) <= 0.05 * n, (movie, got[movie], n)


@pytest.mark.parametrize("folder", FOLDERS)
def test_median_rank_error_bounded(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    got = {r.movie_id: r.median_rating for r in approximate.approx_median_rating_per_movie(read_table(spark, path, "ratings")).collect()}
    _, rows = duckdb_rows(path, "SELECT movie_id, list(rating ORDER BY rating) FROM ratings "
                                "WHERE movie_id IS NOT NULL AND rating IS NOT NULL GROUP BY 1")
    assert set(got) == {m for m, _ in rows}
    for movie, scores in rows:
        n = len(scores)
        target = math.ceil(n / 2)
        ranks = [i + 1 for i, s in enumerate(scores) if s == got[movie]]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n, movie


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_hitters(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    got = {r.movie_id: r.n_est for r in approximate.approx_heavy_hitter_movies(read_table(spark, path, "ratings")).collect()}
    _, exact = duckdb_rows(path, "SELECT movie_id, count(*) FROM ratings WHERE movie_id IS NOT NULL GROUP BY 1")
    total = sum(n for _, n in exact)
    for movie, n in exact:
        if n >= 0.01 * total:
            assert movie in got
        if n < 0.005 * total:
            assert movie not in got
        if movie in got:
            assert abs(got[movie] - n) <= 0.001 * total


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_users_per_segment(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    got = {(r.age_code, r.gender): r.n_users_est
           for r in approximate.approx_distinct_users_per_segment(*load_tables(spark, path)).collect()}
    _, exact = duckdb_rows(path, """
        SELECT u.age_code, u.gender, count(DISTINCT r.user_id)
        FROM ratings r JOIN users u ON r.user_id = u.user_id JOIN movies m ON r.movie_id = m.movie_id
        WHERE u.age_code IS NOT NULL AND u.gender IS NOT NULL GROUP BY 1, 2""")
    assert set(got) == {(a, g) for a, g, _ in exact}
    for a, g, n in exact:
        assert abs(got[(a, g)] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_raters_in_any_span_of_months_within_five_percent(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    sketches = approximate.monthly_rater_sketches(read_table(spark, path, "ratings"))
    got = {tuple(r)[:2]: r.n_users_est for r in approximate.approx_distinct_raters_per_month_span(sketches).select(
        F.date_format(F.to_utc_timestamp("from_month", "America/Denver"), "yyyy-MM"),
        F.date_format(F.to_utc_timestamp("to_month", "America/Denver"), "yyyy-MM"),
        "n_users_est",
    ).collect()}
    _, rows = duckdb_rows(path, """SELECT DISTINCT strftime(make_timestamp(ts_epoch * 1000000), '%Y-%m'), user_id FROM ratings
                                   WHERE ts_epoch IS NOT NULL AND user_id IS NOT NULL""")
    raters = {}
    for month, user in rows:
        raters.setdefault(month, set()).add(user)
    months = sorted(raters)
    assert len(got) == len(months) * (len(months) + 1) // 2
    for i, first in enumerate(months):
        seen = set()
        for last in months[i:]:
            seen |= raters[last]
            assert abs(got[first, last] - len(seen)) <= 0.05 * len(seen)
