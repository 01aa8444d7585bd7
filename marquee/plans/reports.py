"""The six ranking reports, each a lazy DataFrame over ratings, users and movies.

- best rated overall: movies with more than ``threshold`` scores, by their
  two-decimal mean, then score count, then title;
- most rated in one segment: an age band, a season or an occupation;
- most rated per gender (M and F) and per genre (ties kept).

All reports count joined ratings: a ratings row paired with every users row
and movies row of equal key (the best-rated report pairs with movies only).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.scores import score_value
from marquee.functions.time import check_season, season_of
from marquee.operators.aggregates import joined_counts, movie_score_stats
from marquee.operators.topk import check_k, count_order, top_k
from marquee.schema import GENDERS, GENRES

DEFAULT_K = 10
DEFAULT_THRESHOLD = 500
DEFAULT_AGE_CODE = 18
DEFAULT_SEASON = "Spring"
DEFAULT_OCCUPATION = 7

COUNT_COLUMNS = ["position", "movie_id", "title", "n_ratings"]


def score_order() -> list[Column]:
    """Formatted mean (as a number) desc, score count desc, title asc null first, movie_id."""
    return [
        score_value(F.col("avg_rating")).desc(),
        F.col("n_ratings").desc(),
        F.col("title").asc_nulls_first(),
        F.col("movie_id").asc(),
    ]


def rank_best_rated(stats: DataFrame, k: int, threshold: int, by: Sequence[str] = ()) -> DataFrame:
    """Top k of per-movie score stats with more than ``threshold`` scores."""
    eligible = stats.where(F.col("n_ratings") > F.lit(threshold))
    return top_k(eligible, k, score_order(), by=by)


def top_rated_overall(
    ratings: DataFrame, movies: DataFrame, k: int = DEFAULT_K, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Best-rated movies among those with more than ``threshold`` scores.

    Users are not consulted, so ratings by unknown users count here.
    """
    ranked = rank_best_rated(movie_score_stats(ratings, movies), check_k(k), threshold)
    return ranked.select("position", "movie_id", "title", "avg_rating", "n_ratings")


def _top_in_segment(
    ratings: DataFrame,
    users: DataFrame,
    movies: DataFrame,
    k: int,
    user_filter: Column | None = None,
    rating_filter: Column | None = None,
) -> DataFrame:
    counts = joined_counts(ratings, users, movies, user_filter=user_filter, rating_filter=rating_filter)
    return top_k(counts, check_k(k), count_order()).select(*COUNT_COLUMNS)


def top_by_age_band(
    ratings: DataFrame, users: DataFrame, movies: DataFrame, k: int = DEFAULT_K, age_code: int = DEFAULT_AGE_CODE
) -> DataFrame:
    """The k most-rated movies among ratings by users of one age band code."""
    return _top_in_segment(ratings, users, movies, k, user_filter=F.col("age_code") == F.lit(age_code))


def top_by_season(
    ratings: DataFrame,
    users: DataFrame,
    movies: DataFrame,
    k: int = DEFAULT_K,
    season: str = DEFAULT_SEASON,
    tz: str = "UTC",
) -> DataFrame:
    """The k most-rated movies among ratings made in one season, all years pooled."""
    check_season(season)
    return _top_in_segment(ratings, users, movies, k, rating_filter=season_of("ts_epoch", tz) == F.lit(season))


def top_by_occupation(
    ratings: DataFrame,
    users: DataFrame,
    movies: DataFrame,
    k: int = DEFAULT_K,
    occupation_code: int = DEFAULT_OCCUPATION,
) -> DataFrame:
    """The k most-rated movies among ratings by users of one occupation code."""
    return _top_in_segment(
        ratings, users, movies, k, user_filter=F.col("occupation_code") == F.lit(occupation_code)
    )


def top_per_gender(
    ratings: DataFrame, users: DataFrame, movies: DataFrame, k: int = DEFAULT_K, genders: Sequence[str] = GENDERS
) -> DataFrame:
    """For each listed gender value (exact match), the k most-rated movies."""
    counts = joined_counts(
        ratings, users, movies, user_attrs=["gender"], user_filter=F.col("gender").isin(list(genders))
    )
    return top_k(counts, check_k(k), count_order(), by=["gender"]).select("gender", *COUNT_COLUMNS)


def top_per_genre(
    ratings: DataFrame, users: DataFrame, movies: DataFrame, k: int = DEFAULT_K, genres: Sequence[str] = GENRES
) -> DataFrame:
    """For each listed genre, the movies ranked k or better by count, ties kept."""
    counts = joined_counts(ratings, users, movies, per_genre=True, listed_genres=list(genres))
    ranked = top_k(counts, check_k(k), [F.col("n_ratings").desc()], by=["genre"], ties=True, rank_col="rank")
    return ranked.select("rank", "genre", "movie_id", "title", "n_ratings")
