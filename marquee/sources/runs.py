"""Tables that a job can write again: each run adds a folder, and the newest counts.

A rerun replaces the rows of earlier runs for every reader, but removes no
files, so a job that stops half-way leaves the last whole result in place and
may even read the table that it is about to replace.

A table is either replaced as a whole, or by parts: then each run also lists
the parts that it brings, and a part is taken from the last run that lists it.
"""

from __future__ import annotations

import re
import time
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.sources.storage import stored

RUN = "run"
_PARTS = "parts"
_ROWS = "rows"


def write_run(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the newest run of the table at ``path`` and return it as read back."""
    return stored(df, f"{path}/{RUN}={time.time_ns()}")


def newest_run(spark: SparkSession, path: str) -> str:
    """The folder of the newest run at ``path``, or ``path`` itself if it is a plain table."""
    files = spark.read.schema(T.StructType()).parquet(path).inputFiles()
    runs = [found for file in files if (found := re.search(rf"/{RUN}=(\d+)/[^/]*$", unquote(file)))]
    return f"{path}/{RUN}={max((r[1] for r in runs), key=int)}" if runs else path


def write_parts(df: DataFrame, path: str, key: str, parts: DataFrame) -> DataFrame:
    """Replace in the table at ``path`` all rows whose ``key`` is in ``parts``, one column, by ``df``.

    A part without rows in ``df`` has none afterwards. Returns ``df`` as read back.
    """
    run = time.time_ns()
    rows = stored(df, f"{path}/{_ROWS}/{RUN}={run}")
    # Written last: rows count only once their parts are listed.
    stored(parts.select(F.col(parts.columns[0]).alias(key)).distinct(), f"{path}/{_PARTS}/{RUN}={run}")
    return rows


def read_parts(spark: SparkSession, path: str, key: str, schema: T.StructType) -> DataFrame:
    """The current rows of a table that is written by parts."""
    listed = spark.read.schema(T.StructType([schema[key], T.StructField(RUN, T.LongType())])).parquet(f"{path}/{_PARTS}")
    newest = listed.groupBy(key).agg(F.max(RUN).alias(RUN))
    rows = spark.read.schema(T.StructType([*schema.fields, T.StructField(RUN, T.LongType())])).parquet(f"{path}/{_ROWS}")
    return rows.join(newest, [key, RUN], "left_semi").drop(RUN)


def last_part(spark: SparkSession, path: str, key: str, schema: T.StructType) -> tuple[object, DataFrame] | None:
    """The greatest ``key`` that a table written by parts has, with its rows; None if nothing was written yet.

    Reads the rows of one run only, however many there are.
    """
    try:
        listed = spark.read.schema(T.StructType([schema[key], T.StructField(RUN, T.LongType())])).parquet(f"{path}/{_PARTS}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    last = listed.agg(F.max(F.struct(key, RUN)).alias("last")).first()["last"]
    if last is None:
        return None
    rows = spark.read.schema(schema).parquet(f"{path}/{_ROWS}/{RUN}={last[RUN]}")
    return last[key], rows.where(F.col(key) == F.lit(last[key]))
