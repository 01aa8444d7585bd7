"""Joins of ratings with the user and movie dimensions.

The dimension tables are not validated: a key may be null, missing or carried
by several rows. A joined rating counts once per matching users row and once
per matching movies row. Rather than materialising that product, the
dimensions are reduced to one row per key and attribute combination with a
weight ``_w`` (the number of rows it stands for); measures multiply by the
weights. This keeps every join on a unique key, so a duplicated dimension key
never multiplies the large ratings table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.genres import explode_genres, is_listed_genre
from marquee.schema import GENRES

WEIGHT = "_w"


def weighted_users(
    users: DataFrame,
    attrs: Sequence[str] = (),
    where: Column | None = None,
    scope: Sequence[str] = (),
) -> DataFrame:
    """One row per (scope, user_id, attrs) with the number of users rows it stands for."""
    u = users.where(F.col("user_id").isNotNull())
    if where is not None:
        u = u.where(where)
    return u.groupBy(*scope, "user_id", *attrs).agg(F.count(F.lit(1)).alias(WEIGHT))


def weighted_movies(movies: DataFrame, attrs: Sequence[str] = ("title",), scope: Sequence[str] = ()) -> DataFrame:
    """One row per (scope, movie_id, attrs) with the number of movies rows it stands for."""
    m = movies.where(F.col("movie_id").isNotNull())
    return m.groupBy(*scope, "movie_id", *attrs).agg(F.count(F.lit(1)).alias(WEIGHT))


def weighted_genres(
    movies: DataFrame,
    listed: Sequence[str] | None = GENRES,
    scope: Sequence[str] = (),
) -> DataFrame:
    """One row per (scope, movie_id, title, genre) weighted by occurrences.

    Genres split on '|' without trimming; a null genres value gives no row and
    a repeated piece counts twice. With ``listed`` set, only those genres
    (exact match) are kept; with ``None`` every piece is kept, the empty one
    included.
    """
    m = movies.where(F.col("movie_id").isNotNull())
    per_row = m.groupBy(*scope, "movie_id", "title", "genres").agg(F.count(F.lit(1)).alias("_rows"))
    pieces = per_row.select(
        *scope, "movie_id", "title", "_rows", explode_genres("genres").alias("genre")
    )
    if listed is not None:
        pieces = pieces.where(is_listed_genre("genre", tuple(listed)))
    return pieces.groupBy(*scope, "movie_id", "title", "genre").agg(F.sum("_rows").alias(WEIGHT))


def join_star(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Every rating paired with every matching users row and movies row.

    Used where the joined rows themselves are the output; reports aggregate
    through the weighted dimensions instead.
    """
    u = users.where(F.col("user_id").isNotNull())
    m = movies.where(F.col("movie_id").isNotNull())
    r = ratings.where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull())
    return r.join(u, "user_id").join(m, "movie_id")
