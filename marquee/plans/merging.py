"""Bringing the standing tables up to date with delivered files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.plans.delivery import load_delivered_movies, load_delivered_ratings, load_delivered_users
from marquee.schema import TABLES
from marquee.sources.runs import newest_run
from marquee.sources.tables import table_path

ORIGIN = {"path": T.StringType(), "line_no": T.LongType()}


def read_standing(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A standing table, given or written by an earlier merge, with the delivered file and line of each row."""
    schema = T.StructType([*TABLES[name].fields, *[T.StructField(c, t) for c, t in ORIGIN.items()]])
    return spark.read.schema(schema).parquet(newest_run(spark, table_path(folder, name)))


def _with_origin(table: DataFrame) -> DataFrame:
    """``table`` with the delivered file and line of each row; null for rows that no delivery brought."""
    return table.withColumns({c: F.lit(None).cast(t) for c, t in ORIGIN.items() if c not in table.columns})


def _not_delivered_again(standing: DataFrame, lines: DataFrame) -> DataFrame:
    """Standing rows, except those that an earlier merge took from a file that is delivered now."""
    rows = _with_origin(standing)
    # Most rows have no path; they stay without going through the join, where they would meet in one task.
    ours = rows.where(F.col("path").isNull())
    return ours.unionByName(rows.where(F.col("path").isNotNull()).join(lines.select("path").distinct(), "path", "left_anti"))


def merge_keyed(standing: DataFrame, delivered: DataFrame, lines: DataFrame, key: str) -> DataFrame:
    """Standing rows with those of a delivered ``key`` replaced by its last delivered row.

    The last row is that of the greatest path, then line. Rows with a null key
    replace nothing and all stay.
    """
    known = delivered.where(F.col(key).isNotNull())
    values = F.struct(*[c for c in delivered.columns if c != key])
    last = known.groupBy(key).agg(F.max_by(values, F.struct("path", "line_no")).alias("_last")).select(key, "_last.*")
    kept = _not_delivered_again(standing, lines).join(last.select(key), key, "left_anti")
    return kept.unionByName(last).unionByName(delivered.where(F.col(key).isNull()))


def merge_deliveries(
    ratings: DataFrame, users: DataFrame, movies: DataFrame, lines: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Ratings, users and movies with all accepted delivered lines merged in.

    Delivered users and movies replace the standing rows of their id, and
    delivered ratings are added. The results keep each row's file and line, so
    merging a delivery into them once more changes nothing.
    """
    return (
        _not_delivered_again(ratings, lines).unionByName(load_delivered_ratings(lines)),
        merge_keyed(users, load_delivered_users(lines), lines, "user_id"),
        merge_keyed(movies, load_delivered_movies(lines), lines, "movie_id"),
    )
