"""Measures of joined ratings per movie, computed before the dimension joins.

Ratings are aggregated per movie (and per segment) first, so the partial
aggregation absorbs a movie that holds a large share of all rows, and the
movies dimension joins a table with one row per movie instead of one per
rating (eager aggregation).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.scores import format_score
from marquee.operators.joins import WEIGHT, weighted_genres, weighted_movies, weighted_users
from marquee.operators.skew import split_join


def _scaled(name: str, factor: str) -> Column:
    return (F.col(name) * F.col(factor)).alias(name)


def mean_of(score_sum: Column, n_scores: Column) -> Column:
    """Mean score from a sum and count, null when there are no scores."""
    return F.when(n_scores > 0, score_sum.cast("double") / n_scores)


def movie_score_stats(ratings: DataFrame, movies: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Rows, scores and mean per (movie_id, title) over ratings paired with movies.

    Users are not consulted. Columns: movie_id, title, n_rows, n_ratings,
    score_sum, mean_rating, avg_rating (two decimals, half to even).
    """
    per_movie = (
        ratings.where(F.col("movie_id").isNotNull())
        .groupBy(*scope, "movie_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count("rating").alias("n_ratings"),
            F.sum("rating").alias("score_sum"),
        )
    )
    joined = per_movie.join(weighted_movies(movies, scope=scope), [*scope, "movie_id"])
    out = joined.select(
        *scope,
        "movie_id",
        "title",
        _scaled("n_rows", WEIGHT),
        _scaled("n_ratings", WEIGHT),
        _scaled("score_sum", WEIGHT),
    )
    mean = mean_of(F.col("score_sum"), F.col("n_ratings"))
    return out.withColumn("mean_rating", mean).withColumn("avg_rating", format_score(F.col("mean_rating")))


def joined_counts(
    ratings: DataFrame,
    users: DataFrame,
    movies: DataFrame,
    *,
    user_attrs: Sequence[str] = (),
    user_filter: Column | None = None,
    rating_attrs: Mapping[str, Column] | None = None,
    rating_filter: Column | None = None,
    per_genre: bool = False,
    listed_genres: Sequence[str] | None = None,
    with_scores: bool = False,
) -> DataFrame:
    """Joined-rating counts grouped by movie (or genre and movie) and segment.

    A joined rating is a ratings row paired with every matching users row and
    movies row; null or unmatched keys drop it. Output: the segment columns,
    movie_id, title, [genre,] n_ratings (joined rows, null scores included)
    and, with ``with_scores``, n_scores and score_sum over non-null scores.
    """
    rating_attrs = dict(rating_attrs or {})
    u = weighted_users(users, user_attrs, user_filter)
    r = ratings.where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull())
    if rating_filter is not None:
        r = r.where(rating_filter)
    scores = ["rating"] if with_scores else []
    r = r.select("user_id", "movie_id", *scores, *[c.alias(n) for n, c in rating_attrs.items()])
    ru = split_join(r, u, "user_id")
    keys = ["movie_id", *user_attrs, *rating_attrs]
    measures = [F.sum(WEIGHT).alias("n_ratings")]
    if with_scores:
        measures += [
            F.sum(F.when(F.col("rating").isNotNull(), F.col(WEIGHT))).alias("n_scores"),
            F.sum(F.col("rating") * F.col(WEIGHT)).alias("score_sum"),
        ]
    per_movie = ru.groupBy(*keys).agg(*measures)
    if per_genre:
        dim = weighted_genres(movies, listed_genres)
        dim_cols = ["title", "genre"]
    else:
        dim = weighted_movies(movies)
        dim_cols = ["title"]
    joined = per_movie.join(dim, "movie_id")
    cols = [*user_attrs, *rating_attrs, "movie_id", *dim_cols, _scaled("n_ratings", WEIGHT)]
    if with_scores:
        cols += [
            F.coalesce(F.col("n_scores") * F.col(WEIGHT), F.lit(0).cast("long")).alias("n_scores"),
            _scaled("score_sum", WEIGHT),
        ]
    return joined.select(*cols)
