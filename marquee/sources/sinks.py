"""Report sinks: one CSV file with a header per output folder."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_single_csv(
    df: DataFrame, path: str, order: Sequence[Column] = (), columns: Sequence[Column] | None = None
) -> None:
    """Overwrite ``path`` with one CSV part file holding a header and ``df`` in ``order``.

    ``columns`` (optional) is the projection written, applied after sorting so
    the order may use columns that are not written.

    One file per report is the deliverable, so the rows are gathered into a
    single partition; only small, already ranked results go through here. An
    empty result still gives a header-only file.
    """
    out = df.repartition(1)
    if order:
        out = out.sortWithinPartitions(*order)
    if columns is not None:
        out = out.select(*columns)
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("emptyValue", "")
        # Titles are written as they are: the CSV writer would trim blanks by default.
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_partitioned(df: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Overwrite only the ``keys`` partitions present in ``df`` under ``path``.

    A rerun of the same partition replaces its earlier files instead of
    adding copies; other partitions stay untouched.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*keys)
        .parquet(path)
    )


def replace_partitions(df: DataFrame, path: str, key: str, values: DataFrame) -> None:
    """Replace the partition under ``path`` of every ``key`` in ``values`` by its rows of ``df``.

    A key without rows in ``df`` is left with an empty partition if it had one.
    """
    write_partitioned(df, path, [key])
    emptied = values.select(key).distinct().join(df.select(key).distinct(), key, "left_anti")
    held = df.sparkSession.read.schema(df.schema).parquet(path)
    partition = F.regexp_replace("_metadata.file_path", "/[^/]*$", "").alias("_partition")
    # One row per delivery that lost all its rows; file paths come as encoded URIs.
    old = held.select(key, partition).distinct().join(emptied, key, "left_semi")
    for row in old.toLocalIterator():
        df.drop(key).limit(0).write.mode("overwrite").parquet(unquote(row["_partition"]))


def write_per_key(
    df: DataFrame,
    key: str,
    values: Sequence[str],
    path_prefix: str,
    order: Sequence[Column] = (),
    columns: Sequence[Column] | None = None,
    parallel: int = 8,
) -> list[str]:
    """Write ``<path_prefix><value>`` for every listed value, one CSV file each.

    Unlike ``partitionBy``, every listed value gets a folder (header-only when
    it has no rows), the key column stays in the file, and folder names are
    the values as they are. ``df`` should be small and materialised; the
    writes run as concurrent jobs.
    """
    def one(value: str) -> str:
        path = f"{path_prefix}{value}"
        write_single_csv(df.where(F.col(key) == F.lit(value)), path, order, columns)
        return path

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        return list(pool.map(one, values))
