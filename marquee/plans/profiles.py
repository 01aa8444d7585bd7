"""Decoded user profiles and the materialised joined-ratings table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marquee.functions.codes import decode_age_band, decode_occupation
from marquee.functions.time import season_of
from marquee.operators.joins import join_star

ENRICHED_COLUMNS = [
    "user_id", "movie_id", "rating", "ts_epoch", "gender", "age_code", "age_band", "occupation_code",
    "occupation", "zip", "title", "genres", "season",
]


def decode_user_profiles(users: DataFrame) -> DataFrame:
    """Every users row with its age band and occupation labels."""
    return users.select(
        "user_id",
        "gender",
        "age_code",
        decode_age_band("age_code").alias("age_band"),
        "occupation_code",
        decode_occupation("occupation_code").alias("occupation"),
    )


def enriched_ratings(ratings: DataFrame, users: DataFrame, movies: DataFrame, tz: str = "UTC") -> DataFrame:
    """Joined ratings with user and movie attributes, decoded labels and season.

    This is the one output that is the joined rows themselves, so the join is
    materialised; both joins are on keys Spark can split when one is hot.
    """
    joined = join_star(ratings, users, movies)
    return joined.select(
        "user_id",
        "movie_id",
        "rating",
        "ts_epoch",
        "gender",
        "age_code",
        decode_age_band("age_code").alias("age_band"),
        "occupation_code",
        decode_occupation("occupation_code").alias("occupation"),
        "zip",
        "title",
        "genres",
        season_of("ts_epoch", tz).alias("season"),
    )


def write_enriched(enriched: DataFrame, path: str) -> None:
    """Write the joined table as Parquet, replacing an earlier run."""
    enriched.write.mode("overwrite").parquet(path)
