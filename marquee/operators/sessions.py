"""Rating sessions: runs of a user's ratings with small gaps between them.

A session is a maximal run of one user's ratings in time order where each
rating is at most ``gap_seconds`` after the one before. Sessions are first
cut per user and UTC day, so a very active user spreads over as many tasks
as it has active days; the pieces of a session that crosses midnight are
then stitched with a window over each user's active days (one row per day,
never per rating).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.time import utc_instant

SESSION_GAP_SECONDS = 1800
DAY_SECONDS = 86400
# Ratings that one task sorts into sessions; a stream has its own fixed number of tasks.
SORTED_ROWS = 500_000


def session_pieces(ratings: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions cut at UTC day boundaries: (user_id, day, first, last, n) per piece.

    Grouping by user and day spreads a user who holds a large share of all
    rows over as many tasks as it has active days; ``stitch_sessions`` joins
    the pieces of a session that crosses midnight. Rows are shuffled before
    they are sorted into sessions, so no task sorts a whole input split.
    """
    timed = ratings.where(F.col("user_id").isNotNull() & F.col("ts_epoch").isNotNull()).withColumn(
        "day", F.floor(F.col("ts_epoch") / F.lit(DAY_SECONDS))
    )
    tasks = [] if ratings.isStreaming else [max(math.ceil(timed.count() / SORTED_ROWS), 1)]
    timed = timed.select("user_id", "day", "ts_epoch").repartition(*tasks, "user_id", "day")
    pieces = timed.groupBy(
        "user_id", "day", F.session_window(utc_instant("ts_epoch"), f"{gap_seconds} seconds").alias("s")
    ).agg(
        F.min("ts_epoch").alias("first"),
        F.max("ts_epoch").alias("last"),
        F.count(F.lit(1)).alias("n_ratings"),
    )
    return pieces.select("user_id", "day", "first", "last", "n_ratings")


def stitch_sessions(pieces: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Join day pieces into whole sessions: (user_id, session_start, session_end, n_ratings).

    Within a day, pieces are more than the gap apart. Across midnight, only a
    day's first piece can continue the previous day's last piece, so the
    chain is found with a window over each user's active days (one row per
    day, never per rating).
    """
    days = pieces.groupBy("user_id", "day").agg(
        F.min("first").alias("f_start"),
        F.max_by("first", "last").alias("l_start"),
        F.max("last").alias("l_end"),
        F.count(F.lit(1)).alias("n_pieces"),
    )
    by_day = Window.partitionBy("user_id").orderBy("day")
    linked = (F.lag("day").over(by_day) == F.col("day") - 1) & (
        F.col("f_start") - F.lag("l_end").over(by_day) <= F.lit(gap_seconds)
    )
    days = days.withColumn("link", F.coalesce(linked, F.lit(False)))
    # The last piece of a day continues the previous day's chain only when it
    # is also that day's first piece and that piece links back.
    passes_through = (F.col("n_pieces") == 1) & F.col("link")
    days = days.withColumn("_reset_start", F.when(~passes_through, F.col("l_start")))
    days = days.withColumn(
        "l_origin",
        F.last("_reset_start", ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, 0)),
    )
    days = days.withColumn(
        "f_origin", F.when(F.col("link"), F.lag("l_origin").over(by_day)).otherwise(F.col("f_start"))
    )
    tagged = pieces.join(days.select("user_id", "day", "f_start", "l_start", "f_origin", "l_origin"), ["user_id", "day"])
    origin = (
        F.when(F.col("first") == F.col("f_start"), F.col("f_origin"))
        .when(F.col("first") == F.col("l_start"), F.col("l_origin"))
        .otherwise(F.col("first"))
    )
    sessions = tagged.groupBy("user_id", origin.alias("_origin")).agg(
        F.min("first").alias("_start"), F.max("last").alias("_end"), F.sum("n_ratings").alias("n_ratings")
    )
    return sessions.select(
        "user_id",
        utc_instant("_start").alias("session_start"),
        utc_instant("_end").alias("session_end"),
        "n_ratings",
    )
