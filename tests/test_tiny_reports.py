"""The six reports and the suite on the tiny data set, checked by hand."""

from __future__ import annotations

import glob
import os

import pytest

from marquee.plans import reports, suite
from marquee.sources.delimited import read_dat_folder

from tiny import write_dat_folder


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tiny"))
    write_dat_folder(folder)
    return read_dat_folder(spark, folder, encoding="ISO-8859-1")


def ids_counts(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy("position").collect()]


def test_reader_keeps_types_nulls_and_latin1(tables):
    ratings, users, movies = tables
    assert ratings.count() == 14
    assert dict(users.select("user_id", "zip").collect())[1] == "01234"
    assert movies.where("movie_id = 30").first()["title"] == "Café Nuit (1992)"
    assert movies.where("movie_id = 60").first()["genres"] is None
    assert ratings.where("rating IS NULL").count() == 1
    assert ratings.where("ts_epoch IS NULL").count() == 1


def test_best_rated(tables):
    ratings, _, movies = tables
    got = reports.top_rated_overall(ratings, movies, k=3, threshold=1)
    assert ids_counts(got, "movie_id", "avg_rating", "n_ratings") == [(30, "4.50", 2), (10, "4.00", 3), (40, "4.00", 2)]


def test_age_band_ties_break_on_title_then_id(tables):
    got = reports.top_by_age_band(*tables, k=3, age_code=18)
    assert ids_counts(got, "movie_id", "n_ratings") == [(10, 2), (40, 2), (20, 2)]


@pytest.mark.parametrize(
    "season, expected",
    [("Spring", [(10, 2), (20, 1), (50, 1)]), ("Winter", [(30, 2), (20, 1), (60, 1)])],
)
def test_season_in_utc_whatever_the_session_zone(tables, season, expected):
    got = reports.top_by_season(*tables, k=3, season=season)
    assert ids_counts(got, "movie_id", "n_ratings") == expected


def test_unknown_season_is_an_error(tables):
    with pytest.raises(ValueError):
        reports.top_by_season(*tables, k=3, season="spring")


def test_negative_k_is_an_error_and_zero_is_empty(tables):
    with pytest.raises(ValueError):
        reports.top_by_age_band(*tables, k=-1)
    assert reports.top_by_age_band(*tables, k=0).count() == 0


def test_occupation(tables):
    got = reports.top_by_occupation(*tables, k=3, occupation_code=7)
    assert ids_counts(got, "movie_id", "n_ratings") == [(30, 2), (10, 1), (60, 1)]


def test_gender_lists(tables):
    got = reports.top_per_gender(*tables, k=3)
    rows = [(r.gender, r.movie_id, r.n_ratings) for r in got.orderBy("gender", "position").collect()]
    assert rows == [("F", 30, 2), ("F", 10, 1), ("F", 40, 1), ("M", 10, 2), ("M", 40, 1), ("M", 20, 1)]


def test_genre_lists_keep_ties(tables):
    got = reports.top_per_genre(*tables, k=2)
    rows = [(r["rank"], r.genre, r.movie_id, r.n_ratings) for r in got.orderBy("genre", "rank", "title", "movie_id").collect()]
    assert rows == [
        (1, "Action", 10, 3), (2, "Action", 40, 2), (2, "Action", 20, 2),
        (1, "Children's", 30, 2), (1, "Comedy", 10, 3), (2, "Comedy", 30, 2), (1, "Drama", 80, 2),
    ]


def test_suite_equals_single_reports(tables):
    ratings, users, movies = tables
    got = suite.report_suite(ratings, users, movies, k=2, threshold=1)
    by_output = {}
    for r in got.collect():
        by_output.setdefault(r.output, set()).add((r.position, r["rank"], r.movie_id, r.avg_rating, r.n_ratings))
    single = {
        suite.BEST_RATED: reports.top_rated_overall(ratings, movies, 2, 1),
        suite.AGE_BAND: reports.top_by_age_band(ratings, users, movies, 2),
        suite.SEASON: reports.top_by_season(ratings, users, movies, 2),
        suite.OCCUPATION: reports.top_by_occupation(ratings, users, movies, 2),
    }
    for name, df in single.items():
        cols = df.columns
        want = {
            (r.position, None, r.movie_id, r.avg_rating if "avg_rating" in cols else None, r.n_ratings)
            for r in df.collect()
        }
        assert by_output[name] == want, name
    genres = reports.top_per_genre(ratings, users, movies, 2)
    for r in genres.collect():
        assert (None, r["rank"], r.movie_id, None, r.n_ratings) in by_output[suite.GENRE_PREFIX + r.genre]


def _read_csv(path):
    files = glob.glob(f"{path}/part-*.csv")
    assert len(files) == 1, files
    with open(files[0], encoding="utf-8") as f:
        return f.read().splitlines()


def test_suite_writes_24_single_file_folders_and_reruns_cleanly(tables, scratch):
    ratings, users, movies = tables
    out = os.path.join(scratch, "reports")
    for _ in range(2):
        suite.run_report_suite(ratings, users, movies, out, k=2, threshold=1)
        assert sorted(os.listdir(out)) == sorted(suite.output_names())
    best = _read_csv(f"{out}/{suite.BEST_RATED}")
    assert best[0] == "MovieID,Title,AverageRating,Popularity (Movie rated at least 500 times)"
    assert best[1:] == ["30,Café Nuit (1992),4.50,2", '10,Alder Road (1990),4.00,3']
    assert _read_csv(f"{out}/{suite.AGE_BAND}")[0] == "MovieID,Title,count"
    genre = _read_csv(f"{out}/{suite.GENRE_PREFIX}Action")
    assert genre == ["rank,Genre,MovieID,Title,count", "1,Action,10,Alder Road (1990),3",
                     "2,Action,40,Alder Road (1990),2", '2,Action,20,"Birch, The (1991)",2']
    header_only = [g for g in suite.output_names() if len(_read_csv(f"{out}/{g}")) == 1]
    assert len(header_only) == 14
