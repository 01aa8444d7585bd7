"""Movies that trend, by a popularity that fades with time.

Every rating counts one on the day of its delivery and half as much after each
half-life. The scores of all movies on the last day are kept, so adding a day
reads only that day's delivery. A backlog of days is worked off together.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.operators.topk import top_k
from marquee.plans.reports import DEFAULT_K
from marquee.sources.runs import last_part, read_parts, write_parts

HALF_LIFE_DAYS = 7.0
# Days worked off together span at most so many half-lives, which keeps the weights within a double's range.
BACKLOG_HALF_LIVES = 60
# Scores whose logarithms agree in so many decimals tie: rounding errors of sums must not decide.
TIE_DECIMALS = 9

DAY = "delivered_on"
SCORES = T.StructType(
    [T.StructField(DAY, T.DateType()), T.StructField("movie_id", T.LongType()), T.StructField("score", T.DoubleType())]
)
LISTS = T.StructType([SCORES[DAY], T.StructField("position", T.IntegerType()), SCORES["movie_id"], SCORES["score"]])


def delivery_days(feed: DataFrame, after: dt.date | None) -> list[dt.date]:
    """The days on which ``feed`` brought rows, in order, from the one that follows ``after``."""
    rows = feed if after is None else feed.where(F.col(DAY) > F.lit(after))
    return sorted(row[0] for row in rows.select(DAY).distinct().collect())


def faded_scores(feed: DataFrame, days: list[dt.date], half_life: float, before: DataFrame | None = None) -> DataFrame:
    """Score of every movie on each of ``days``, from the rows of those days and the scores ``before`` them."""
    calendar = F.array(*[F.lit(day) for day in days])

    def halvings(start: Column, end: Column) -> Column:
        return F.datediff(end, start) / F.lit(half_life)

    first = F.lit(days[0])
    # All weights are those of the first day: later rows weigh more, and each day's score is scaled back.
    parts = (
        feed.where(F.col("movie_id").isNotNull() & F.col(DAY).between(first, F.lit(days[-1])))
        .groupBy("movie_id", DAY)
        .agg(F.count(F.lit(1)).alias("n"))
        .select("movie_id", F.array_position(calendar, F.col(DAY)).cast("int").alias("at"),
                (F.col("n") * F.pow(F.lit(2.0), halvings(first, F.col(DAY)))).alias("weight"))
    )
    if before is not None:
        faded = F.col("score") * F.pow(F.lit(0.5), halvings(F.col(DAY), first))
        parts = parts.unionByName(before.select("movie_id", F.lit(1).alias("at"), faded.alias("weight")))
        parts = parts.groupBy("movie_id", "at").agg(F.sum("weight").alias("weight"))
    in_order = W.partitionBy("movie_id").orderBy("at")
    until = F.lead("at", 1, len(days) + 1).over(in_order)
    return (
        parts.select("movie_id", "at", until.alias("until"), F.sum("weight").over(in_order).alias("weight"))
        .select("movie_id", "weight", F.explode(F.slice(calendar, F.col("at"), F.col("until") - F.col("at"))).alias(DAY))
        .select(DAY, "movie_id", (F.col("weight") * F.pow(F.lit(0.5), halvings(first, F.col(DAY)))).alias("score"))
    )


def trending_movies_by_day(feed: DataFrame, store: str, k: int = DEFAULT_K, half_life: float = HALF_LIFE_DAYS) -> DataFrame:
    """The ``k`` movies with the highest faded popularity after each delivery, ties by movie_id.

    Lists and scores are kept in ``store``; days that it already has are not
    read again. Give the same ``k`` and ``half_life`` for one store.
    """
    if half_life <= 0:
        raise ValueError(f"half_life must be above zero, got {half_life}")
    spark = feed.sparkSession
    done = last_part(spark, f"{store}/scores", DAY, SCORES)
    days = delivery_days(feed, done and done[0])
    while days:
        batch = [day for day in days if (day - days[0]).days <= BACKLOG_HALF_LIVES * half_life]
        days = days[len(batch):]
        scores = faded_scores(feed, batch, half_life, done and done[1])
        order = [F.round(F.log("score"), TIE_DECIMALS).desc(), F.col("movie_id")]
        listed = spark.createDataFrame([(day,) for day in batch], T.StructType([SCORES[DAY]]))
        write_parts(top_k(scores, k, order, by=[DAY]).select(*LISTS.names), f"{store}/lists", DAY, listed)
        # Written last: the days count as done once their scores are there.
        last = F.col(DAY) == F.lit(batch[-1])
        write_parts(scores.where(last), f"{store}/scores", DAY, listed.where(last))
        done = last_part(spark, f"{store}/scores", DAY, SCORES)
    if done is None:
        return spark.createDataFrame([], LISTS)
    return read_parts(spark, f"{store}/lists", DAY, LISTS)
