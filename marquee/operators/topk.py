"""Top-k selection, overall or per group, with or without ties.

Ranking goes through a window filtered on a literal bound, which Spark plans
as ``TakeOrderedAndProject`` when there is no group and as a
``WindowGroupLimit`` ahead of the shuffle when there is; neither sorts the
whole input in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_order(count_col: str = "n_ratings") -> list[Column]:
    """Most rows first, then title ascending with null first, then movie_id."""
    return [F.col(count_col).desc(), F.col("title").asc_nulls_first(), F.col("movie_id").asc()]


def check_k(k: int) -> int:
    if k < 0:
        raise ValueError(f"k must be zero or more, got {k}")
    return k


def top_k(
    df: DataFrame,
    k: int,
    order: Sequence[Column],
    by: Sequence[str] = (),
    ties: bool = False,
    rank_col: str = "position",
) -> DataFrame:
    """Rows ranked k or better within each ``by`` group.

    Without ties each group keeps at most k rows numbered 1..k in ``order``;
    with ties the rank has gaps (1, 2, 2, 4) and every row ranked k or better
    stays, so a group may exceed k rows.
    """
    check_k(k)
    fn = F.rank() if ties else F.row_number()
    if not by and not ties:
        # Keep the k first rows (each partition's k first, merged), then
        # number those k rows in one small group.
        limited = df.orderBy(*order).limit(k)
        return limited.withColumn(rank_col, fn.over(Window.partitionBy(F.lit(0)).orderBy(*order)))
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank_col, fn.over(w)).where(F.col(rank_col) <= F.lit(k))
