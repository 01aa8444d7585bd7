"""Learning from ratings: factor vectors and held-out score prediction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.joins import WEIGHT, join_star, weighted_movies, weighted_users
from marquee.operators.model import fit_pair_biases, pair_sums, predict_with_biases, rating_matrix_factors, valid_scores
from marquee.operators.skew import split_join

# 2024-01-01 00:00:00 UTC: ratings before it train, ratings from it on are predicted.
DEFAULT_CUTOFF = 1704067200

__all__ = ["predict_rating", "rating_matrix_factors"]


def predict_rating(
    ratings: DataFrame, users: DataFrame, movies: DataFrame, cutoff: int = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict every joined rating at or after ``cutoff`` from those before it.

    Training and test rows are joined ratings with a whole-star score; the
    model is the training mean plus regularised user and movie offsets, so
    test scores are never read. One output row per test row, repeats kept.

    Training rows are summed per user and movie before they meet the users and
    movies, whose repeated ids then count as weights.
    """
    scored = valid_scores(ratings)
    sums = pair_sums(scored.where(F.col("ts_epoch") < F.lit(cutoff)))
    for weights, key in ((weighted_users(users), "user_id"), (weighted_movies(movies, attrs=()), "movie_id")):
        joined = split_join(sums, weights, key)
        sums = joined.withColumns({c: F.col(c) * F.col(WEIGHT) for c in ("n", "total")}).drop(WEIGHT)
    mean, user_bias, movie_bias = fit_pair_biases(sums)
    test = join_star(scored.where(F.col("ts_epoch") >= F.lit(cutoff)), users, movies)
    return predict_with_biases(test, mean, user_bias, movie_bias).select(
        "user_id", "movie_id", "rating", "ts_epoch", "predicted"
    )
