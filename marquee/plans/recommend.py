"""Recommending movies that a user has not rated yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.model import fit_biases, predict_with_biases, valid_scores
from marquee.operators.numbering import number_rows
from marquee.operators.skew import split_join
from marquee.plans.models import DEFAULT_CUTOFF
from marquee.plans.reports import DEFAULT_K
from marquee.sources.storage import materialise


def first_unseen(seen: DataFrame, n_places: int, k: int) -> DataFrame:
    """The first ``k`` places from 0 to ``n_places`` - 1 that each user has not seen: (user_id, position, place).

    ``seen`` holds each user's places once, and -1 for every user. The places
    between two seen ones are a gap, and only gaps with one of the first ``k``
    are written out, so no user is paired with the whole catalogue.
    """
    by_user = Window.partitionBy("user_id").orderBy("place")
    gaps = seen.select(
        "user_id",
        "place",
        F.lead("place", 1, n_places).over(by_user).alias("next"),
        (F.col("place") + 2 - F.row_number().over(by_user)).alias("unseen"),
    )
    last = F.least(F.col("next") - 1, F.col("place") + k - F.col("unseen"))
    return (
        gaps.where((F.col("unseen") < k) & (F.col("next") > F.col("place") + 1))
        .select("user_id", "unseen", F.posexplode(F.sequence(F.col("place") + 1, last)).alias("nth", "place"))
        .select("user_id", (F.col("unseen") + F.col("nth") + 1).cast("int").alias("position"), "place")
    )


def recommend_unseen_movies(
    ratings: DataFrame, movies: DataFrame, k: int = DEFAULT_K, cutoff: int = DEFAULT_CUTOFF
) -> DataFrame:
    """The ``k`` movies with the highest expected score that each user has not rated before ``cutoff``.

    The expected score is the mean plus the user's and the movie's regularised
    offsets. A user's offset moves all movies alike, so one order of the
    catalogue serves everyone, and each user gets its first unseen places.
    """
    train = materialise(valid_scores(ratings).where(F.col("ts_epoch") < F.lit(cutoff)).select("user_id", "movie_id", "rating"))
    mean, user_bias, movie_bias = fit_biases(train)
    catalogue = movie_bias.join(movies.select("movie_id").distinct(), "movie_id", "left_semi")
    ranked = materialise(number_rows(catalogue, [F.col("b_m").desc(), F.col("movie_id")], "place"))
    seen = split_join(train.select("user_id", "movie_id").distinct(), ranked, "movie_id").select("user_id", "place")
    start = user_bias.select("user_id", F.lit(-1).cast("long").alias("place"))
    chosen = split_join(first_unseen(seen.unionByName(start), ranked.count(), k), ranked.select("place", "movie_id"), "place")
    return predict_with_biases(chosen, mean, user_bias, movie_bias).select("user_id", "position", "movie_id", "predicted")
