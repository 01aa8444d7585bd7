"""Streams over the rating feed, whose rows carry the day of the delivery that brought them.

Clients' clocks may be wrong, but a rating was made on its delivery day at the
latest. Streams therefore take time from the delivery day, so no clock that
runs ahead can push a watermark past ratings that arrive in time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.time import utc_instant, utc_midnight
from marquee.operators.sessions import DAY_SECONDS
from marquee.streaming.runner import latest_per_key, run

COUNTED_DAYS = 7
RESENT_DAYS = 14
# Deliveries may arrive out of order by so much.
ORDER_SLACK = "7 days"


def _days(n: int) -> Column:
    return F.make_dt_interval(F.lit(n))


def feed_daily_counts(feed: DataFrame, days: int = COUNTED_DAYS) -> DataFrame:
    """Ratings per movie in UTC days, of those that arrived within ``days`` days.

    A rating with a time after its delivery day counts on that day.
    """
    delivered = utc_midnight("delivered_on")
    last_moment = delivered + _days(1) - F.make_dt_interval(secs=F.lit(1))
    timed = feed.where(F.col("movie_id").isNotNull() & F.col("ts_epoch").isNotNull())
    # Times beyond any timestamp lie before or after all others.
    made = F.coalesce(utc_instant("ts_epoch"), F.when(F.col("ts_epoch") > 0, last_moment))
    timed = timed.withColumn("made", F.least(made, last_moment)).where(F.col("made") >= delivered - _days(days))
    return (
        timed.withWatermark("made", f"{days + 1} days")
        .groupBy(F.window("made", "1 day").alias("w"), "movie_id")
        .agg(F.count(F.lit(1)).alias("n_ratings"))
        .select(F.col("w.start").alias("day"), "movie_id", "n_ratings")
    )


def stream_feed_daily_counts(feed: DataFrame, state_dir: str, days: int = COUNTED_DAYS) -> DataFrame:
    """Run the daily counts over all deliveries there are and return the current counts.

    What counts depends on each row's own delivery day, not on how deliveries
    fall into micro-batches. The watermark only frees the state of past days.
    """
    run(feed_daily_counts(feed, days), state_dir, "update")
    return latest_per_key(feed.sparkSession, state_dir, ["day", "movie_id"])


_ROW = ("user_id", "movie_id", "rating", "ts_epoch")


def _sendings(feed: DataFrame) -> DataFrame:
    """Number of copies of every row of ``feed`` in each delivery."""
    known = feed.where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull() & F.col("ts_epoch").isNotNull())
    sent = known.withColumn("_now", utc_midnight("delivered_on")).withWatermark("_now", ORDER_SLACK)
    return sent.groupBy(*_ROW, "_now").agg(F.count(F.lit(1)).alias("copies"))


def stream_resent_ratings(feed: DataFrame, state_dir: str, days: int = RESENT_DAYS) -> DataFrame:
    """Ratings that were sent again, each with the delivery that first brought it.

    The stream counts each row's copies per delivery; the watermark frees the
    state of past deliveries. Reading looks back from each delivery of a row
    to those of the ``days`` days before, in one pass in order of time.
    """
    run(_sendings(feed), state_dir, "update")
    found = latest_per_key(feed.sparkSession, state_dir, [*_ROW, "_now"])
    recent = Window.partitionBy(*_ROW).orderBy(F.unix_seconds("_now")).rangeBetween(-days * DAY_SECONDS, Window.currentRow)
    found = found.withColumn("_then", F.min("_now").over(recent))
    # Of copies that arrive together for the first time, one is not a repeat.
    again = F.col("copies") - (F.col("_then") == F.col("_now")).cast("long")
    day = lambda c: F.date_from_unix_date(F.call_function("div", F.unix_seconds(c), F.lit(DAY_SECONDS)).cast("int"))
    return found.where(again > 0).select(
        "user_id",
        "movie_id",
        "rating",
        "ts_epoch",
        day("_now").alias("resent_on"),
        day("_then").alias("first_sent_on"),
        again.alias("n_resent"),
    )
