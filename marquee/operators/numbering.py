"""Numbering all rows of a table in a given order, without gathering them in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.sources.storage import materialise

# monotonically_increasing_id() holds the partition above this bit and the row's place in it below.
_PLACE_BITS = 33


def number_rows(df: DataFrame, order: Sequence[Column | str], name: str) -> DataFrame:
    """``df`` with ``name`` (long): each row's place in ``order``, from 0.

    Rows are sorted by ranges, each partition numbers its own, and the sizes
    of those before it (one row per partition) give its offset.
    """
    placed = materialise(df.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()))
    placed = placed.withColumn("_part", F.shiftright("_at", _PLACE_BITS))
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    place = F.col("_before") + F.col("_at") - F.shiftleft("_part", _PLACE_BITS)
    return placed.join(F.broadcast(offsets), "_part").select(*df.columns, place.alias(name))
