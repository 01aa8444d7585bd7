"""Users who give the same scores to the same movies at nearly the same time, as rings of fake accounts do."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.skew import split_join
from marquee.sources.storage import materialise

WITHIN_SECONDS = 300
LEAST_MOVIES = 3

# Company is searched for in spans of so many times ``seconds``: one rating in 50 is then near a border and in two spans.
_SEARCH_SPAN = 100

_SIDES = ("user_id", "other_user_id")


def _close(seconds: int) -> Column:
    return F.abs(F.col("ts_epoch") - F.col("_ts")) <= seconds


def _span(at: Column, seconds: int, length: int = 4) -> Column:
    return F.call_function("div", at, F.lit(length * max(seconds, 1)))


def _near_spans(seconds: int, length: int = 4) -> Column:
    """The spans of all times close to ``ts_epoch``: mostly its own alone, as spans are long beside ``seconds``."""
    earliest = F.coalesce(F.try_subtract("ts_epoch", F.lit(seconds)), F.lit(-(2**63)))
    latest = F.coalesce(F.try_add("ts_epoch", F.lit(seconds)), F.lit(2**63 - 1))
    return F.array_distinct(F.array(_span(earliest, seconds, length), _span(latest, seconds, length)))


def with_company(rows: DataFrame, seconds: int) -> DataFrame:
    """The different ``rows`` that have another one for the same movie, with the same score, at most ``seconds`` away.

    Only these can make two users agree. Few ratings have such company, so one
    shuffle of all ratings leaves little for the joins that follow.
    """
    spans = rows.withColumn("_span", F.explode(_near_spans(seconds, _SEARCH_SPAN)))
    in_time = Window.partitionBy("movie_id", "rating", "_span").orderBy("ts_epoch", "user_id")
    before = lambda name: F.lag(name).over(in_time)
    # A repeated row follows its equal and is no company.
    repeated = before("ts_epoch").eqNullSafe(F.col("ts_epoch")) & before("user_id").eqNullSafe(F.col("user_id"))
    gaps = spans.withColumn("_repeated", repeated).where(~F.col("_repeated")).select(
        *rows.columns,
        (F.col("ts_epoch") - before("ts_epoch")).alias("_since"),
        (F.lead("ts_epoch").over(in_time) - F.col("ts_epoch")).alias("_until"),
    )
    return gaps.where(F.least("_since", "_until") <= seconds).select(*rows.columns).distinct()


def lockstep_raters(ratings: DataFrame, seconds: int = WITHIN_SECONDS, least: int = LEAST_MOVIES) -> DataFrame:
    """Pairs of users who agree on at least ``least`` movies, and on how many.

    Two users agree on a movie if they gave it the same score at most
    ``seconds`` apart. Ratings without company drop out first. Pairs are then
    looked for without the ``least`` - 1 most popular movies of each user: of the movies that a pair agrees on, the
    least popular is never among these. So a movie that everybody rates brings
    no pairs together; whether a pair agrees on it is looked up at the end.
    """
    if least < 1 or seconds < 0:
        raise ValueError("least must be at least 1 and seconds at least 0")
    rows = with_company(ratings.select("user_id", "movie_id", "rating", "ts_epoch").na.drop(), seconds)
    popular = rows.groupBy("movie_id").agg(F.count(F.lit(1)).alias("_n"))
    order = Window.partitionBy("user_id").orderBy(F.desc("_n"), "movie_id")
    rows = split_join(rows, popular, "movie_id").withColumn("_common", F.dense_rank().over(order) < least).drop("_n")
    rows = materialise(rows)

    other = rows.select(*[F.col(c).alias(f"_{c}") for c in ("user_id", "ts_epoch", "_common")], "movie_id", "rating", _near_spans(seconds).alias("_at"))
    other = other.withColumnsRenamed({"_user_id": "other_user_id", "_ts_epoch": "_ts"})
    near = other.where(~F.col("__common")).withColumn("_span", F.explode("_at")).drop("_at")
    rare = rows.where(~F.col("_common")).withColumn("_span", _span(F.col("ts_epoch"), seconds))
    agreed = rare.join(near, ["movie_id", "rating", "_span"]).where((F.col("user_id") < F.col("other_user_id")) & _close(seconds))
    agreed = materialise(agreed.select(*_SIDES, "movie_id").distinct())

    # What is left out above, for the pairs found: movies that are among the most popular ones of either.
    pairs = agreed.select(*_SIDES).distinct()
    of_first = split_join(pairs, rows.where("_common"), "user_id")
    of_second = split_join(pairs, other.where("__common").drop("_at"), "other_user_id")
    keys = ["movie_id", "rating"]
    more = of_first.join(other.drop("_at"), ["other_user_id", *keys]).where(_close(seconds)).select(*_SIDES, "movie_id")
    more = more.union(of_second.join(rows, ["user_id", *keys]).where(_close(seconds)).select(*_SIDES, "movie_id"))
    found = agreed.union(more).distinct().groupBy(*_SIDES).agg(F.count(F.lit(1)).alias("n_movies"))
    return found.where(F.col("n_movies") >= least)
