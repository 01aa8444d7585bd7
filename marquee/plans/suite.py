"""The report suite: all six reports from one pass over the ratings.

Ratings are read once. Each rating is left-joined to a per-user table of
segment weights (how many users rows of that id fall in the age band, the
occupation, each gender, or anywhere), then everything is summed per movie in
one aggregation. That per-movie profile, one row per movie, feeds all six
reports: ratings by unknown users still count towards the best-rated report
and towards no other, exactly as when each report joins on its own.

``scope`` columns (for example a delivery folder) partition every join,
aggregation and ranking, so several independent data sets are processed in
one job without mixing. ``per`` columns (for example a day) split the ratings
and rankings only: all of them share the users and movies.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.time import check_season, season_of
from marquee.operators.aggregates import mean_of
from marquee.operators.joins import WEIGHT, weighted_genres, weighted_movies
from marquee.operators.skew import split_join
from marquee.operators.topk import check_k, count_order, top_k
from marquee.functions.scores import format_score
from marquee.plans.reports import (
    DEFAULT_AGE_CODE,
    DEFAULT_K,
    DEFAULT_OCCUPATION,
    DEFAULT_SEASON,
    DEFAULT_THRESHOLD,
    score_order,
)
from marquee.schema import GENRES
from marquee.sources.sinks import write_single_csv
from marquee.sources.storage import materialise

BEST_RATED = "top_movies_all_time_output"
AGE_BAND = "top_movies_age_group_output"
SEASON = "top_movies_season_output"
OCCUPATION = "top_movies_occupation_output"
MALE = "top_movies_male_output"
FEMALE = "top_movies_female_output"
GENRE_PREFIX = "top_movies_genre_output_"

# Report folders are written by this many concurrent jobs.
WRITE_PARALLELISM = 24

SUITE_COLUMNS = ["output", "position", "rank", "movie_id", "title", "avg_rating", "n_ratings"]

# Column headers of the written report files.
HEADER_MOVIE_ID = "MovieID"
HEADER_TITLE = "Title"
HEADER_AVERAGE = "AverageRating"
HEADER_POPULARITY = "Popularity (Movie rated at least 500 times)"
HEADER_COUNT = "count"
HEADER_RANK = "rank"
HEADER_GENRE = "Genre"


def output_names(genres: Sequence[str] = GENRES) -> list[str]:
    """The 24 output folder names in report order."""
    return [BEST_RATED, AGE_BAND, SEASON, OCCUPATION, MALE, FEMALE, *[GENRE_PREFIX + g for g in genres]]


def movie_profile(
    ratings: DataFrame,
    users: DataFrame,
    *,
    age_code: int = DEFAULT_AGE_CODE,
    season: str = DEFAULT_SEASON,
    occupation_code: int = DEFAULT_OCCUPATION,
    tz: str = "UTC",
    scope: Sequence[str] = (),
    per: Sequence[str] = (),
) -> DataFrame:
    """One row per (scope, per, movie_id) with every measure the six reports rank."""
    check_season(season)
    user_weights = (
        users.where(F.col("user_id").isNotNull())
        .groupBy(*scope, "user_id")
        .agg(
            F.count(F.lit(1)).alias("w_all"),
            F.count_if(F.col("age_code") == F.lit(age_code)).alias("w_age"),
            F.count_if(F.col("occupation_code") == F.lit(occupation_code)).alias("w_occupation"),
            F.count_if(F.col("gender") == F.lit("M")).alias("w_male"),
            F.count_if(F.col("gender") == F.lit("F")).alias("w_female"),
        )
    )
    r = ratings.where(F.col("movie_id").isNotNull()).select(
        *scope, *per, "user_id", "movie_id", "rating", (season_of("ts_epoch", tz) == F.lit(season)).alias("in_season")
    )
    joined = split_join(r, user_weights, [*scope, "user_id"], "left")

    def total(c: Column) -> Column:
        return F.coalesce(F.sum(c), F.lit(0).cast("long"))

    return joined.groupBy(*scope, *per, "movie_id").agg(
        F.count("rating").alias("n_scores"),
        F.sum("rating").alias("score_sum"),
        total(F.col("w_all")).alias("n_joined"),
        total(F.col("w_age")).alias("n_age"),
        total(F.when(F.col("in_season"), F.col("w_all"))).alias("n_season"),
        total(F.col("w_occupation")).alias("n_occupation"),
        total(F.col("w_male")).alias("n_male"),
        total(F.col("w_female")).alias("n_female"),
    )


def _labelled(df: DataFrame, output: Column, scope: Sequence[str]) -> DataFrame:
    present = set(df.columns)
    cols = [*scope, output.alias("output")]
    for name, kind in [("position", "int"), ("rank", "int"), ("movie_id", "bigint"), ("title", "string"),
                       ("avg_rating", "string"), ("n_ratings", "bigint")]:
        cols.append(F.col(name).cast(kind) if name in present else F.lit(None).cast(kind).alias(name))
    return df.select(*cols)


def last_counts(reports: DataFrame, k: int) -> dict[str, int]:
    """The count in the last place of each most-rated list that has all its ``k`` places filled."""
    lists = reports.where(F.col("output") != BEST_RATED).groupBy("output")
    found = lists.agg(F.count(F.lit(1)).alias("places"), F.min("n_ratings").alias("least"))
    return {row["output"]: row["least"] for row in found.where(F.col("places") >= k).collect()}


def _least(name_of: Column, least: Mapping[str, int]) -> Column:
    """The count that ``least`` gives for a row's name, 1 for other names."""
    bound = F.lit(1)
    for name, count in least.items():
        bound = F.when(name_of == F.lit(name), F.lit(count)).otherwise(bound)
    return bound


def suite_from_profile(
    profile: DataFrame,
    movies: DataFrame,
    k: int = DEFAULT_K,
    threshold: int = DEFAULT_THRESHOLD,
    genres: Sequence[str] = GENRES,
    scope: Sequence[str] = (),
    per: Sequence[str] = (),
    least: Mapping[str, int] | None = None,
) -> DataFrame:
    """Rank the per-movie profile into the 24 labelled report outputs.

    ``least`` may name, for most-rated outputs, a count that every listed movie
    is known to reach; movies below it are then not sorted.
    """
    check_k(k)
    least = least or {}
    groups = [*scope, *per]
    per_title = profile.join(weighted_movies(movies, scope=scope), [*scope, "movie_id"])
    w = F.col(WEIGHT)

    scored = per_title.select(
        *groups,
        "movie_id",
        "title",
        (F.col("n_scores") * w).alias("n_ratings"),
        format_score(mean_of(F.col("score_sum"), F.col("n_scores"))).alias("avg_rating"),
    ).where(F.col("n_ratings") > F.lit(threshold))
    best = top_k(scored, k, score_order(), by=groups)
    parts = [_labelled(best, F.lit(BEST_RATED), groups)]

    segments = [(AGE_BAND, "n_age"), (SEASON, "n_season"), (OCCUPATION, "n_occupation"),
                (MALE, "n_male"), (FEMALE, "n_female")]
    stacked = per_title.select(
        *groups,
        "movie_id",
        "title",
        F.explode(
            F.array(*[F.struct(F.lit(name).alias("output"), (F.col(c) * w).alias("n_ratings")) for name, c in segments])
        ).alias("s"),
    ).select(*groups, "movie_id", "title", "s.output", "s.n_ratings")
    in_segments = {name: least[name] for name, _ in segments if name in least}
    reached = stacked.where(F.col("n_ratings") >= _least(F.col("output"), in_segments))
    counted = top_k(reached, k, count_order(), by=[*groups, "output"])
    parts.append(_labelled(counted, F.col("output"), groups))

    per_genre = profile.where(F.col("n_joined") > 0).join(
        weighted_genres(movies, list(genres), scope=scope), [*scope, "movie_id"]
    )
    genre_counts = per_genre.select(*groups, "genre", "movie_id", "title", (F.col("n_joined") * w).alias("n_ratings"))
    in_genres = {genre: least[GENRE_PREFIX + genre] for genre in genres if GENRE_PREFIX + genre in least}
    genre_counts = genre_counts.where(F.col("n_ratings") >= _least(F.col("genre"), in_genres))
    ranked = top_k(genre_counts, k, [F.col("n_ratings").desc()], by=[*groups, "genre"], ties=True, rank_col="rank")
    parts.append(_labelled(ranked, F.concat(F.lit(GENRE_PREFIX), F.col("genre")), groups))

    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def report_suite(
    ratings: DataFrame,
    users: DataFrame,
    movies: DataFrame,
    k: int = DEFAULT_K,
    *,
    threshold: int = DEFAULT_THRESHOLD,
    age_code: int = DEFAULT_AGE_CODE,
    season: str = DEFAULT_SEASON,
    occupation_code: int = DEFAULT_OCCUPATION,
    genres: Sequence[str] = GENRES,
    tz: str = "UTC",
    scope: Sequence[str] = (),
) -> DataFrame:
    """All six reports as one table labelled by output folder name."""
    profile = movie_profile(
        ratings, users, age_code=age_code, season=season, occupation_code=occupation_code, tz=tz, scope=scope
    )
    return suite_from_profile(profile, movies, k, threshold, genres, scope)


def _file_columns(output: str) -> tuple[list[Column], list[Column]]:
    """Columns with report headers, and row order, for one output folder."""
    movie = F.col("movie_id").alias(HEADER_MOVIE_ID)
    title = F.col("title").alias(HEADER_TITLE)
    if output == BEST_RATED:
        cols = [movie, title, F.col("avg_rating").alias(HEADER_AVERAGE), F.col("n_ratings").alias(HEADER_POPULARITY)]
        return cols, [F.col("position")]
    if output.startswith(GENRE_PREFIX):
        genre = F.lit(output[len(GENRE_PREFIX):]).alias(HEADER_GENRE)
        cols = [F.col("rank").alias(HEADER_RANK), genre, movie, title, F.col("n_ratings").alias(HEADER_COUNT)]
        return cols, [F.col("rank"), F.col("title").asc_nulls_first(), F.col("movie_id")]
    return [movie, title, F.col("n_ratings").alias(HEADER_COUNT)], [F.col("position")]


def suite_writes(reports: DataFrame, out_dir: str, genres: Sequence[str] = GENRES) -> list[tuple[str, DataFrame, list, list]]:
    """(path, rows, columns, order) of each of the 24 output folders of one suite."""
    writes = []
    for name in output_names(genres):
        cols, order = _file_columns(name)
        path = f"{out_dir.rstrip('/')}/{name}"
        writes.append((path, reports.where(F.col("output") == F.lit(name)), cols, order))
    return writes


def run_writes(writes: list[tuple[str, DataFrame, list, list]], parallel: int = WRITE_PARALLELISM) -> list[str]:
    """Run independent single-file writes as concurrent Spark jobs."""
    def one(w: tuple[str, DataFrame, list, list]) -> str:
        path, rows, cols, order = w
        write_single_csv(rows, path, order=order, columns=cols)
        return path

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        return list(pool.map(one, writes))


def write_suite(reports: DataFrame, out_dir: str, genres: Sequence[str] = GENRES) -> list[str]:
    """Write the 24 outputs of one suite as single-file CSV folders under ``out_dir``.

    Every folder is overwritten, so a rerun after a stop leaves the same 24
    files; a genre without rows gets a header-only file. ``reports`` should be
    materialised (checkpointed) first: each folder is one small write, and the
    writes run as concurrent jobs.
    """
    return run_writes(suite_writes(reports, out_dir, genres))


def run_report_suite(
    ratings: DataFrame,
    users: DataFrame,
    movies: DataFrame,
    out_dir: str,
    k: int = DEFAULT_K,
    *,
    threshold: int = DEFAULT_THRESHOLD,
    age_code: int = DEFAULT_AGE_CODE,
    season: str = DEFAULT_SEASON,
    occupation_code: int = DEFAULT_OCCUPATION,
    genres: Sequence[str] = GENRES,
    tz: str = "UTC",
) -> DataFrame:
    """The whole job: one pass over the ratings, 24 CSV folders under ``out_dir``.

    The per-movie profile and the ranked reports are checkpointed in the
    session's checkpoint folder, so a lost executor never forces a re-read of
    the ratings while the folders are written. Returns the reports.
    """
    profile = materialise(
        movie_profile(ratings, users, age_code=age_code, season=season, occupation_code=occupation_code, tz=tz)
    )
    reports = materialise(suite_from_profile(profile, movies, k, threshold, genres))
    write_suite(reports, out_dir, genres)
    return reports
