"""Reading headerless '::'-separated text files (users.dat, movies.dat, ratings.dat).

Two readers:

- ``read_dat`` is the fast path: Spark's CSV reader with the table's declared
  schema, '::' as separator and quoting switched off, so a title that starts
  with a quote cannot swallow later fields. It accepts any encoding Spark
  knows (the public movie file is ISO-8859-1).
- ``read_lines`` keeps every line as text with its file path and 1-based line
  number, for the strict parser in ``marquee.sources.landing`` that rejects
  malformed lines into a quarantine instead of guessing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.schema import FIELD_SEPARATOR, TABLES

DAT_FILES = {"ratings": "ratings.dat", "users": "users.dat", "movies": "movies.dat"}


def read_dat(
    spark: SparkSession,
    path: str,
    table: str,
    encoding: str = "UTF-8",
    mode: str = "PERMISSIVE",
) -> DataFrame:
    """Read a '::' file into the declared columns of ``table``; empty fields are null."""
    return (
        spark.read.schema(TABLES[table])
        .option("sep", FIELD_SEPARATOR)
        .option("header", False)
        .option("quote", "")
        .option("encoding", encoding)
        .option("mode", mode)
        .csv(path)
    )


def read_dat_folder(
    spark: SparkSession, folder: str, encoding: str = "UTF-8"
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The ratings, users and movies of a folder holding the three .dat files."""
    base = folder.rstrip("/")
    return tuple(read_dat(spark, f"{base}/{DAT_FILES[t]}", t, encoding) for t in ("ratings", "users", "movies"))


def read_lines(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Text lines of the files at ``path`` as (path, line_no, line).

    Line numbers are computed without gathering a file in one place: each
    input split numbers its own lines, and a running sum of split sizes per
    file (one row per split) gives every split its offset.
    """
    value = F.col("value")
    line = value if encoding.upper() == "UTF-8" else F.decode(value.cast("binary"), encoding)
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_rid"),
        line.alias("line"),
    )
    splits = raw.groupBy("path", "_block").agg(F.min("_rid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    numbered = raw.join(offsets, ["path", "_block"])
    return numbered.select(
        "path", (F.col("_offset") + F.col("_rid") - F.col("_first") + 1).alias("line_no"), "line"
    )
