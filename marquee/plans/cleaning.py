"""Clean copies of the rating tables: one row per id, listed genres only, one rating per user and movie."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.genres import split_genres
from marquee.operators.model import valid_scores
from marquee.plans.activity import latest_rating_per_user_movie
from marquee.schema import GENRE_SEPARATOR, GENRES


def one_row_per_id(table: DataFrame, key: str) -> DataFrame:
    """Of the rows with one ``key`` the greatest, comparing the other columns in order, null lowest; null keys drop."""
    values = F.struct(*[c for c in table.columns if c != key])
    kept = table.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(values).alias("_row"))
    return kept.select(key, "_row.*").select(*table.columns)


def listed_genres(genres: Column | str) -> Column:
    """The listed genres among the pieces of ``genres``, each once, blanks around a piece and case ignored; null if none."""
    pieces = F.transform(split_genres(genres), lambda piece: F.lower(F.trim(piece)))
    found = F.filter(F.array(*[F.lit(g) for g in GENRES]), lambda genre: F.array_contains(pieces, F.lower(genre)))
    return F.nullif(F.array_join(found, GENRE_SEPARATOR), F.lit(""))


def clean_tables(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Ratings, users and movies without their known defects.

    Users and movies keep one row per id, with blanks around genders and titles
    removed, genders in capitals and genres spelt as listed. Of each user's
    ratings of a movie the latest stays, then the highest, if it has a time and
    one to five stars. Repeated rows of any table change nothing.
    """
    timed = valid_scores(ratings).where(F.col("ts_epoch").isNotNull())
    return (
        latest_rating_per_user_movie(timed).select(*ratings.columns),
        one_row_per_id(users, "user_id").withColumn("gender", F.upper(F.trim("gender"))),
        one_row_per_id(movies, "movie_id").withColumns({"title": F.trim("title"), "genres": listed_genres("genres")}),
    )
