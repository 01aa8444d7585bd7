"""Joins that stay balanced when one key holds a large share of the rows.

Adaptive execution splits a skewed join partition only when both inputs come
straight from a shuffle made for that join. An aggregated side, such as
per-user weights, is already partitioned by the key, so a plain join reuses
that partitioning and cannot be split: a user holding a third of all ratings
would land in one task.

``split_join`` joins on one more column that is the same for every row of a
key. The aggregated side's partitioning then no longer covers the join keys,
Spark shuffles both inputs for the join, and adaptive execution splits the
hot partitions (``skew=true`` in the final plan). The rows are those of the
plain join. This relies on ``spark.sql.requireAllClusterKeysForCoPartition``
being at its default, true.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_EXTRA = "_even"


def split_join(big: DataFrame, small: DataFrame, key: str | Sequence[str], how: str = "inner") -> DataFrame:
    """``big.join(small, key, how)``, planned so that hot keys of ``big`` can be split."""
    keys = [key] if isinstance(key, str) else list(key)
    extra = F.pmod(F.hash(*keys), F.lit(1))
    return big.withColumn(_EXTRA, extra).join(small.withColumn(_EXTRA, extra), [*keys, _EXTRA], how).drop(_EXTRA)
