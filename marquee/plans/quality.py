"""Data-quality audits of the four input tables.

Each audit lists or counts one kind of defect; ``data_quality_summary`` puts
all counts in one table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.genres import is_listed_genre, split_genres
from marquee.functions.titles import title_issues
from marquee.operators.skew import split_join
from marquee.schema import AGE_BANDS, GENDERS, OCCUPATIONS
from marquee.sources.landing import quarantine

RATING_COLUMNS = ["user_id", "movie_id", "rating", "ts_epoch"]


def _distinct_ids(df: DataFrame, key: str) -> DataFrame:
    return df.where(F.col(key).isNotNull()).select(key).distinct()


def orphan_ratings(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Ratings rows (repeats kept) whose user or movie is missing; a null id matches nothing."""
    known_users = _distinct_ids(users, "user_id").withColumn("_user_known", F.lit(True))
    known_movies = _distinct_ids(movies, "movie_id").withColumn("_movie_known", F.lit(True))
    flagged = split_join(split_join(ratings, known_users, "user_id", "left"), known_movies, "movie_id", "left")
    no_user = F.col("_user_known").isNull()
    no_movie = F.col("_movie_known").isNull()
    missing = (
        F.when(no_user & no_movie, F.lit("both")).when(no_user, F.lit("user")).when(no_movie, F.lit("movie"))
    )
    return flagged.where(no_user | no_movie).select(*RATING_COLUMNS, missing.alias("missing"))


def duplicate_user_keys(users: DataFrame) -> DataFrame:
    """User ids carried by two or more users rows, with their count of distinct whole rows."""
    whole = F.struct(*[F.col(c) for c in users.columns])
    return (
        users.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(whole).alias("n_distinct"))
        .where(F.col("n_rows") >= 2)
    )


def duplicate_movie_keys(movies: DataFrame) -> DataFrame:
    """Movie ids carried by two or more movies rows, with distinct rows and titles."""
    whole = F.struct(*[F.col(c) for c in movies.columns])
    return (
        movies.where(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(whole).alias("n_distinct"),
            F.count_distinct("title").alias("n_titles"),
        )
        .where(F.col("n_rows") >= 2)
    )


def repeated_rating_rows(ratings: DataFrame) -> DataFrame:
    """Distinct ratings rows occurring more than once (nulls equal), with their copies."""
    return (
        ratings.groupBy(*RATING_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n_copies"))
        .where(F.col("n_copies") >= 2)
    )


def invalid_rating_values(ratings: DataFrame) -> DataFrame:
    """Ratings rows (repeats kept) whose score is missing or not a whole star 1-5."""
    r = F.col("rating")
    issue = F.when(r.isNull(), F.lit("null")).when(~r.isin(1, 2, 3, 4, 5), F.lit("out_of_range"))
    return ratings.select(*RATING_COLUMNS, issue.alias("issue")).where(F.col("issue").isNotNull())


def unknown_codes_audit(users: DataFrame) -> DataFrame:
    """Users rows per (attribute, value) whose gender, age code or occupation code is not known."""
    checks = [
        ("gender", F.col("gender"), F.col("gender").isin(list(GENDERS))),
        ("age_code", F.col("age_code"), F.col("age_code").isin(list(AGE_BANDS))),
        ("occupation_code", F.col("occupation_code"), F.col("occupation_code").isin(list(OCCUPATIONS))),
    ]
    stacked = users.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("attribute"), value.cast("string").alias("value"),
                             F.coalesce(known, F.lit(False)).alias("known"))
                    for name, value, known in checks
                ]
            )
        ).alias("c")
    ).select("c.*")
    return (
        stacked.where(~F.col("known"))
        .groupBy("attribute", "value")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def genre_vocabulary_audit(movies: DataFrame) -> DataFrame:
    """Genre pieces that are not one of the listed genres, with the movies rows holding them."""
    pieces = movies.where(F.col("genres").isNotNull()).select(
        F.array_distinct(split_genres("genres")).alias("_pieces")
    )
    unlisted = pieces.select(F.explode("_pieces").alias("genre")).where(~is_listed_genre("genre"))
    return unlisted.groupBy("genre").agg(F.count(F.lit(1)).alias("n_movies"))


def title_anomalies(movies: DataFrame) -> DataFrame:
    """Movies rows (repeats kept) whose title is null, mis-decoded, padded, overlong or lacks a year."""
    return movies.select("movie_id", "title", title_issues("title").alias("issues")).where(F.size("issues") > 0)


def _counts(table: str, checks: list[tuple[str, Column]], df: DataFrame) -> DataFrame:
    agg = df.agg(*[F.coalesce(c, F.lit(0)).cast("long").alias(name) for name, c in checks])
    return agg.select(
        F.explode(F.array(*[F.struct(F.lit(table).alias("table_name"), F.lit(n).alias("check"), F.col(n).alias("n"))
                            for n, _ in checks])).alias("c")
    ).select("c.*")


def _shared_key_rows(df: DataFrame, key: str) -> DataFrame:
    per_key = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    return per_key.agg(F.sum(F.when(F.col("_rows") >= 2, F.col("_rows"))).alias("shared_key"))


def _orphan_count(ratings: DataFrame, dimension: DataFrame, key: str, check: str) -> DataFrame:
    """Ratings rows whose ``key`` is null or matches no ``dimension`` row.

    Rows are counted per key first (map-side combined, so a key with a third
    of all rows is one row per partition), and only those per-key counts meet
    the distinct dimension keys.
    """
    per_key = ratings.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    known = _distinct_ids(dimension, key).withColumn("_known", F.lit(True))
    matched = per_key.join(known, key, "left")
    return matched.agg(
        F.lit("ratings").alias("table_name"),
        F.lit(check).alias("check"),
        F.coalesce(F.sum(F.when(F.col("_known").isNull(), F.col("_rows"))), F.lit(0)).cast("long").alias("n"),
    )


def data_quality_summary(
    ratings: DataFrame, users: DataFrame, movies: DataFrame, landing_lines: DataFrame
) -> DataFrame:
    """Counts of every known defect across the four tables, zero included."""
    rating = F.col("rating")
    ratings_counts = _counts(
        "ratings",
        [
            ("rows", F.count(F.lit(1))),
            ("null_rating", F.count_if(rating.isNull())),
            ("out_of_range_rating", F.count_if(rating.isNotNull() & ~rating.between(1, 5))),
            ("null_ts", F.count_if(F.col("ts_epoch").isNull())),
        ],
        ratings,
    )
    orphans = _orphan_count(ratings, users, "user_id", "orphan_user").unionByName(
        _orphan_count(ratings, movies, "movie_id", "orphan_movie")
    )
    distinct_ratings = ratings.groupBy(*RATING_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    repeated = distinct_ratings.agg(
        F.lit("ratings").alias("table_name"),
        F.lit("repeated_rows").alias("check"),
        F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).cast("long").alias("n"),
    )
    users_counts = _counts(
        "users",
        [("rows", F.count(F.lit(1))), ("null_key", F.count_if(F.col("user_id").isNull()))],
        users,
    )
    users_shared = _shared_key_rows(users, "user_id").select(
        F.lit("users").alias("table_name"), F.lit("shared_key").alias("check"),
        F.coalesce(F.col("shared_key"), F.lit(0)).cast("long").alias("n"),
    )
    movies_counts = _counts(
        "movies",
        [
            ("rows", F.count(F.lit(1))),
            ("null_key", F.count_if(F.col("movie_id").isNull())),
            ("null_genres", F.count_if(F.col("genres").isNull())),
        ],
        movies,
    )
    movies_shared = _shared_key_rows(movies, "movie_id").select(
        F.lit("movies").alias("table_name"), F.lit("shared_key").alias("check"),
        F.coalesce(F.col("shared_key"), F.lit(0)).cast("long").alias("n"),
    )
    lines_counts = _counts("landing_lines", [("rows", F.count(F.lit(1)))], landing_lines)
    rejected = quarantine(landing_lines).agg(
        F.lit("landing_lines").alias("table_name"), F.lit("rejected").alias("check"), F.count(F.lit(1)).alias("n")
    )
    parts = [ratings_counts, orphans, repeated, users_counts, users_shared, movies_counts, movies_shared, lines_counts, rejected]
    return reduce(DataFrame.unionByName, parts)
