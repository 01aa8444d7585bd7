"""The report suite kept current as daily deliveries arrive, with a log of what moves in each list.

All measures that the reports rank are sums per movie. They are kept as of the
last delivery, so a new one costs a pass over its own rows and a ranking, not
another pass over all ratings. A backlog of days is worked off together.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.plans.reports import DEFAULT_K
from marquee.plans.suite import last_counts, movie_profile, suite_from_profile, write_suite
from marquee.plans.trending import DAY, delivery_days
from marquee.sources.runs import last_part, read_parts, write_parts
from marquee.sources.storage import materialise

# Days worked off together; each takes one row per movie.
BACKLOG_DAYS = 60
# Stands in for the delivery day of the ratings that were there before all deliveries.
STANDING = dt.date(1900, 1, 1)

CHANGES = T.StructType(
    [
        T.StructField(DAY, T.DateType()),
        T.StructField("output", T.StringType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("place_before", T.IntegerType()),
        T.StructField("place_after", T.IntegerType()),
    ]
)


def running_profiles(before: DataFrame, added: DataFrame, days: list[dt.date]) -> DataFrame:
    """Profiles as of each delivery: column ``at`` is 0 for ``before`` and the place in ``days`` after that."""
    measures = [c for c in before.columns if c not in (DAY, "movie_id")]
    calendar = F.array(*[F.lit(day) for day in days])
    steps = before.withColumn("at", F.lit(0)).unionByName(
        added.withColumn("at", F.array_position(calendar, F.col(DAY)).cast("int"))
    )
    in_order = W.partitionBy("movie_id").orderBy("at")
    until = F.lead("at", 1, len(days) + 1).over(in_order)
    sums = steps.select("movie_id", "at", until.alias("until"), *[F.sum(c).over(in_order).alias(c) for c in measures])
    return sums.select("movie_id", F.explode(F.sequence("at", F.col("until") - 1)).alias("at"), *measures)


def place_changes(reports: DataFrame, days: list[dt.date]) -> DataFrame:
    """Movies whose place in a report differs from the one before, given reports numbered by ``at`` from 0."""
    place, none = F.coalesce("position", "rank"), F.lit(None).cast("int")
    key = ["output", "movie_id", "title"]
    after = reports.select("at", *key, none.alias("place_before"), place.alias("place_after"))
    before = reports.select((F.col("at") + 1).alias("at"), *key, place.alias("place_before"), none.alias("place_after"))
    both = after.unionByName(before).where(F.col("at").between(1, len(days))).groupBy("at", *key)
    moved = both.agg(F.max("place_before").alias("place_before"), F.max("place_after").alias("place_after"))
    calendar = F.array(*[F.lit(day) for day in days])
    return moved.where(~F.col("place_before").eqNullSafe(F.col("place_after"))).select(
        F.element_at(calendar, F.col("at")).alias(DAY), *key, "place_before", "place_after"
    )


def refresh_reports_daily(
    ratings: DataFrame, users: DataFrame, movies: DataFrame, feed: DataFrame, store: str, k: int = DEFAULT_K
) -> DataFrame:
    """Add the deliveries of ``feed`` to ``ratings`` and return how each changes the places in the reports.

    ``store`` keeps the ratings with all deliveries added, the changes, the
    sums per movie and the 24 report folders as of the last delivery. Given the
    same store again, the job goes on with the next delivery. A day counts as
    done only when all its results are written; if a run stops before that, the
    next one replaces what it left.
    """
    spark = ratings.sparkSession
    day_of = lambda days: spark.createDataFrame([(day,) for day in days], T.StructType([CHANGES[DAY]]))
    standing = ratings.withColumn(DAY, F.lit(STANDING))
    profile = movie_profile(standing, users, per=[DAY])
    state = last_part(spark, f"{store}/profile", DAY, profile.schema)
    if state is None:
        write_parts(standing, f"{store}/ratings", DAY, day_of([STANDING]))
        profile = materialise(profile)
        reports = materialise(suite_from_profile(profile, movies, k))
        write_suite(reports, f"{store}/reports")
        write_parts(spark.createDataFrame([], CHANGES), f"{store}/changes", DAY, day_of([STANDING]))
        write_parts(profile, f"{store}/profile", DAY, day_of([STANDING]))
        state = last_part(spark, f"{store}/profile", DAY, profile.schema)
    else:
        reports = suite_from_profile(state[1], movies, k)
    days = delivery_days(feed, state[0])
    while days:
        batch, days = days[:BACKLOG_DAYS], days[BACKLOG_DAYS:]
        rows = feed.where(F.col(DAY).between(F.lit(batch[0]), F.lit(batch[-1])))
        write_parts(rows.select(*standing.columns), f"{store}/ratings", DAY, day_of(batch))
        running = materialise(running_profiles(state[1], movie_profile(rows, users, per=[DAY]), batch))
        # Deliveries only add ratings: what counts less than the last place before them isn't listed after them either.
        by_day = materialise(suite_from_profile(running, movies, k, per=["at"], least=last_counts(reports, k)))
        write_parts(place_changes(by_day, batch), f"{store}/changes", DAY, day_of(batch))
        reports = by_day.where(F.col("at") == len(batch))
        write_suite(reports, f"{store}/reports")
        last = running.where(F.col("at") == len(batch)).withColumn(DAY, F.lit(batch[-1])).select(*profile.columns)
        write_parts(last, f"{store}/profile", DAY, day_of(batch[-1:]))
        state = last_part(spark, f"{store}/profile", DAY, profile.schema)
    return read_parts(spark, f"{store}/changes", DAY, CHANGES)
