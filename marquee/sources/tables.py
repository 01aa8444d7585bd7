"""Reading the rating tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.schema import TABLES
from marquee.sources.runs import newest_run


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the table's declared schema; of a table that jobs rewrite, the newest run."""
    return spark.read.schema(TABLES[name]).parquet(newest_run(spark, table_path(folder, name)))


def load_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The ratings, users and movies tables of one folder."""
    return tuple(read_table(spark, folder, n) for n in ("ratings", "users", "movies"))
