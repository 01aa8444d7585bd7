"""Answers with stated error bounds.

Sketches (HyperLogLog++ for distinct counts, Greenwald-Khanna summaries for
quantiles) are built per partition and merged, so no group's values are ever
gathered in one place. They suit few, large groups. Where groups are many
and mostly small (one per movie), an exact count from map-side combined
aggregations is cheaper than a sketch per group, and meets any bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.time import utc_month_start
from marquee.operators.skew import split_join

# Relative standard deviation of the distinct-count sketches: a 5% bound is
# five standard deviations, and below about 10,000 distinct values the sketch
# runs in its near-exact linear-counting range.
DISTINCT_RSD = 0.01
HEAVY_HITTER_SHARE = 0.01


def approx_distinct_raters_per_movie(ratings: DataFrame) -> DataFrame:
    """Distinct non-null raters per movie, counted exactly (well within the 5% bound).

    A distinct-count sketch at this accuracy keeps about 13 KB per group in
    every partition, far more than the (movie, user) pairs of the many
    rarely rated movies. The exact count is two hash aggregations instead:
    pairs are deduplicated map-side and shuffled by (movie, user), which
    spreads a movie rated by a third of all users, and only per-partition
    counts are shuffled by movie.
    """
    return (
        ratings.where(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(F.count_distinct("user_id").cast("double").alias("n_users_est"))
    )


def approx_median_rating_per_movie(ratings: DataFrame) -> DataFrame:
    """Median score per movie with at least one score: s_r at rank r = ceil(n / 2), exactly.

    Scores take few distinct values, so each movie's histogram (one row per
    score value) is counted with a map-side combined hash aggregation, and
    a running sum over that handful of rows finds the median. No group's
    ratings, and no per-group sketch, are ever held in one place.
    """
    hist = (
        ratings.where(F.col("movie_id").isNotNull() & F.col("rating").isNotNull())
        .groupBy("movie_id", "rating")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    upto = Window.partitionBy("movie_id").orderBy("rating").rowsBetween(Window.unboundedPreceding, 0)
    ranked = hist.withColumn("_upto", F.sum("_c").over(upto)).withColumn(
        "_n", F.sum("_c").over(Window.partitionBy("movie_id"))
    )
    return (
        ranked.where(F.col("_upto") >= F.ceil(F.col("_n") / 2))
        .groupBy("movie_id")
        .agg(F.min("rating").alias("median_rating"))
    )


def approx_heavy_hitter_movies(ratings: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Movies holding at least ``share`` of all ratings with a movie id, with their counts.

    Counts per movie come from map-side partial aggregation, so a movie with
    a third of all rows costs one row per partition in the shuffle; the total
    is a scalar subquery, not a join.
    """
    rated = ratings.where(F.col("movie_id").isNotNull())
    total = rated.select(F.count(F.lit(1))).scalar()
    per_movie = rated.groupBy("movie_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_movie.where(F.col("_n") >= F.lit(share) * total).select(
        "movie_id", F.col("_n").cast("double").alias("n_est")
    )


def approx_distinct_users_per_segment(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Estimated distinct raters per (age band code, gender) over joined ratings.

    A user counts in a segment when one of its users rows is in the segment
    and it has a rating of a catalogued movie; duplicates never matter for a
    distinct count, so only distinct ids cross each shuffle.
    """
    known_movies = movies.where(F.col("movie_id").isNotNull()).select("movie_id").distinct()
    pairs = ratings.where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull()).select("user_id", "movie_id")
    raters = split_join(pairs, known_movies, "movie_id", "left_semi").select("user_id").distinct()
    segments = (
        users.where(F.col("user_id").isNotNull() & F.col("age_code").isNotNull() & F.col("gender").isNotNull())
        .select("user_id", "age_code", "gender")
        .distinct()
        .join(raters, "user_id", "left_semi")
    )
    return segments.groupBy("age_code", "gender").agg(
        F.approx_count_distinct("user_id", DISTINCT_RSD).cast("double").alias("n_users_est")
    )


# A sketch of 2**14 registers is off by less than 1% in two of three cases.
MONTH_SKETCH_BITS = 14


def monthly_rater_sketches(ratings: DataFrame) -> DataFrame:
    """(month, raters): for each UTC month with rows, a sketch of who rated in it. Sketches of several months can be merged."""
    month = utc_month_start("ts_epoch")
    known = ratings.where(F.col("user_id").isNotNull() & month.isNotNull())
    return known.groupBy(month.alias("month")).agg(F.hll_sketch_agg("user_id", MONTH_SKETCH_BITS).alias("raters"))


def approx_distinct_raters_per_month_span(sketches: DataFrame) -> DataFrame:
    """Estimated number of different raters in every span of months, from ``monthly_rater_sketches`` alone."""
    # One row per month is all there is, so a window over the whole table does no harm.
    starts = F.collect_list("month").over(Window.orderBy("month"))
    spans = sketches.withColumn("_starts", starts).withColumn("from_month", F.explode("_starts"))
    so_far = Window.partitionBy("from_month").orderBy("month")
    merged = spans.withColumn("_raters", F.hll_union_agg("raters").over(so_far))
    return merged.select(
        "from_month", F.col("month").alias("to_month"), F.hll_sketch_estimate("_raters").cast("double").alias("n_users_est")
    )
