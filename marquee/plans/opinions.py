"""How opinions change: a user's earlier score of a movie, and lasting shifts of a movie's mean score."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.time import utc_month_start
from marquee.operators.runs import best_runs

SHIFT_PENALTY = 15.0
_KEYS = ("user_id", "movie_id")
_LEAST_TIME = -(2**63) + 1


def previous_rating_per_feed_row(feed: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every row of ``feed`` with the same user's last earlier score of that movie and its time.

    Earlier scores may come from ``ratings`` or from any delivery of ``feed``.
    Of scores given at the same time, the greatest counts. Rows are looked up
    in one pass in order of time, per user and movie, so a movie with very
    many ratings is spread over its users.
    """
    known = F.col("user_id").isNotNull() & F.col("movie_id").isNotNull() & F.col("ts_epoch").isNotNull()
    columns = [*_KEYS, "rating", "ts_epoch"]
    events = feed.where(known).select(*columns, "delivered_on", F.lit(True).alias("_fed"))
    scored = ratings.where(known & F.col("rating").isNotNull()).select(*columns)
    events = events.unionByName(scored, allowMissingColumns=True)
    # A range frame looks one second back, for which there must be room below.
    time = F.greatest("ts_epoch", F.lit(_LEAST_TIME))
    before = Window.partitionBy(*_KEYS).orderBy(time).rangeBetween(Window.unboundedPreceding, -1)
    scores = F.when(F.col("rating").isNotNull(), F.struct("ts_epoch", "rating"))
    found = events.withColumn("_last", F.max(scores).over(before)).where("_fed")
    found = found.select(
        *feed.columns, F.col("_last.rating").alias("previous_rating"), F.col("_last.ts_epoch").alias("previous_ts")
    )
    return found.unionByName(feed.where(~known), allowMissingColumns=True)


def rating_shifts_per_movie(ratings: DataFrame, penalty: float = SHIFT_PENALTY) -> DataFrame:
    """Months (UTC) from which on a movie's mean score differs lastingly, with the means before and after.

    A movie's months are cut into runs so that the squared differences of all
    scores from the mean of their run, and ``penalty`` for every run but the
    first, add up to the least. Steady movies have no rows.
    """
    month, score = utc_month_start("ts_epoch"), F.col("rating").cast("long")
    monthly = (
        ratings.where(F.col("movie_id").isNotNull() & F.col("rating").between(1, 5) & month.isNotNull())
        .groupBy("movie_id", month.alias("month"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum(score).alias("total"), F.sum(score * score).alias("squares"))
    )
    # Few bytes but much work: spread it as widely as other shuffles.
    parts = int(ratings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    history = monthly.repartition(parts, "movie_id").groupBy("movie_id").agg(F.sort_array(F.collect_list(F.struct("month", "n", "total", "squares"))).alias("_m"))
    runs = best_runs(F.col("_m.n"), F.col("_m.total"), F.col("_m.squares"), F.lit(float(penalty)))
    cut = history.select("movie_id", "_m", runs.alias("_runs"))
    shifts = cut.select("movie_id", "_m", "_runs", F.posexplode("_runs").alias("_at", "_run")).where("_at > 0")
    return shifts.select(
        "movie_id",
        F.get("_m", F.col("_run.start"))["month"].alias("shift_month"),
        F.get("_runs", F.col("_at") - 1)["mean"].alias("mean_before"),
        F.col("_run.mean").alias("mean_after"),
    )
