"""Streaming versions of the reports and counts.

Ratings (or delivered lines) arrive as a stream of Parquet files; dimension
tables are static. Each query keeps running state in its checkpoint, writes
each micro-batch's changes, and offers a reader for its current result.
Unless a query's purpose is to drop late data, no watermark is set: a row is
counted however late it arrives, so state holds one entry per key (use the
RocksDB state store provider for large state).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.scores import format_score
from marquee.functions.time import season_of, utc_instant
from marquee.operators.aggregates import mean_of
from marquee.operators.joins import WEIGHT, weighted_genres, weighted_movies, weighted_users
from marquee.operators.topk import top_k
from marquee.plans.reports import DEFAULT_K, DEFAULT_THRESHOLD, rank_best_rated
from marquee.schema import GENRES
from marquee.sources.landing import file_kind, parse_lines, with_reason
from marquee.operators.sessions import SESSION_GAP_SECONDS, session_pieces, stitch_sessions

DAY = "1 day"
TRENDING_K = 3
# Daily counts that one task spreads over sliding windows.
SPREAD_ROWS = 100_000
LATE_DELAY = "7 days"


# Daily counts per movie ------------------------------------------------------

def daily_movie_counts_stream(ratings: DataFrame) -> DataFrame:
    """Ratings per movie in tumbling UTC days; no row is dropped for lateness."""
    counted = (
        ratings.where(F.col("ts_epoch").isNotNull() & F.col("movie_id").isNotNull())
        .groupBy(F.window(utc_instant("ts_epoch"), DAY).alias("w"), "movie_id")
        .agg(F.count(F.lit(1)).alias("n_ratings"))
    )
    return counted.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "movie_id", "n_ratings"
    )


# Deduplication -------------------------------------------------------------------


# Running counts and top lists ----------------------------------------------------


def best_rated_from_sums(sums: DataFrame, movies: DataFrame, k: int, threshold: int) -> DataFrame:
    joined = sums.join(weighted_movies(movies), "movie_id")
    stats = joined.select(
        "movie_id",
        "title",
        (F.col("n_scores") * F.col(WEIGHT)).alias("n_ratings"),
        format_score(mean_of(F.col("score_sum"), F.col("n_scores"))).alias("avg_rating"),
    )
    return rank_best_rated(stats, k, threshold).select("position", "movie_id", "title", "avg_rating", "n_ratings")


def genre_lists_from_counts(per_movie: DataFrame, movies: DataFrame, k: int) -> DataFrame:
    counts = per_movie.join(weighted_genres(movies, GENRES), "movie_id").select(
        "genre", "movie_id", "title", (F.col("n_joined") * F.col(WEIGHT)).alias("n_ratings")
    )
    ranked = top_k(counts, k, [F.col("n_ratings").desc()], by=["genre"], ties=True, rank_col="rank")
    return ranked.select("rank", "genre", "movie_id", "title", "n_ratings")


# Windows ----------------------------------------------------------------------------

def weekly_windows_from_daily(daily: DataFrame, days: int = 7) -> DataFrame:
    """Counts per (window_start, movie) for windows of ``days`` days sliding by one day.

    A day's count belongs to the windows starting on it and on the
    ``days - 1`` days before, so the windows are summed from daily counts
    instead of keeping one state entry per row and window.
    """
    starts = F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("_back")
    spread = daily.select("window_start", "movie_id", "n_ratings", starts)
    shifted = F.timestamp_seconds(F.unix_seconds("window_start") - F.col("_back") * F.lit(86400))
    return spread.groupBy(shifted.alias("window_start"), "movie_id").agg(F.sum("n_ratings").alias("n_ratings"))


# Delivered lines ------------------------------------------------------------------

def _write_parsed(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # Each file kind is parsed from the same micro-batch; keep it in
        # memory for the three passes (a lost block is recomputed).
        batch.persist()
        try:
            _write_kinds(batch, batch_id)
        finally:
            batch.unpersist()

    def _write_kinds(batch: DataFrame, batch_id: int) -> None:
        for name in ("users.dat", "movies.dat", "ratings.dat"):
            parsed = parse_lines(batch, name)
            kind = name.removesuffix(".dat")
            parsed.where(F.col("reason").isNull()).drop("line", "reason").write.mode("overwrite").parquet(
                f"{out_dir}/{kind}/batch_id={batch_id}"
            )
            parsed.where(F.col("reason").isNotNull()).select("path", "line_no", "line", "reason").write.mode(
                "overwrite"
            ).parquet(f"{out_dir}/quarantine_{kind}/batch_id={batch_id}")

    return write
