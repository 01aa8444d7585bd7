"""Movie scores with the strictness of their raters taken out.

Each user has a leniency and each movie a deviation from the mean, both kept
small by a penalty. Eliminating the users leaves one linear equation per
movie, solved by preconditioned conjugate gradients. Alternating between users
and movies would need hundreds of passes where both have many ratings. The
ratings stay in place during all passes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.grid import grid_of, part_of, parts_for, send, sums_over_ratings, with_sums
from marquee.operators.model import valid_scores
from marquee.sources.storage import materialise

PENALTY = 5.0
# Largest error of an adjusted score.
TOLERANCE = 1e-4
MOST_PASSES = 200


def _counted(rows: DataFrame, key: str) -> DataFrame:
    return materialise(rows.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.sum("rating").cast("double").alias("total")))


def leniency_adjusted_scores(ratings: DataFrame, penalty: float = PENALTY, tolerance: float = TOLERANCE) -> DataFrame:
    """Per movie: n_ratings, mean_rating and adjusted_score, over ratings with both ids and one to five stars.

    With m the mean of all these ratings, leniencies a and deviations b make
    the sum of (rating - m - a - b)**2 over all ratings, plus ``penalty`` times
    the sum of all a**2 and b**2, as small as possible. The adjusted score is
    m + b, at most ``tolerance`` from the exact solution.
    """
    if penalty <= 0 or tolerance <= 0:
        raise ValueError("penalty and tolerance must be above zero")
    rows = valid_scores(ratings)
    users, movies = _counted(rows, "user_id"), _counted(rows, "movie_id")
    totals = movies.agg(F.sum("total").alias("total"), F.sum("n").alias("n")).first()
    mean = totals.total / totals.n if totals.n else 0.0
    parts = parts_for(totals.n or 0)
    users, movies = users.withColumn("part", part_of("user_id", parts)), movies.withColumn("part", part_of("movie_id", parts))
    grid = grid_of(rows, users, movies, parts)

    def through_users(rated: DataFrame, value: Column, state: DataFrame) -> DataFrame:
        """``state`` with ``back``: for each movie, the sum over its ratings of their user's shrunken ``value``."""
        shrunken = rated.withColumn("mean", value / (F.col("n") + F.lit(penalty)))
        sent = send(shrunken, "users", "user_id", "mean", parts)
        return with_sums(state, sums_over_ratings(grid, sent, "movies", parts), "movie_id", "back")

    above = F.col("total") - F.col("n") * F.lit(mean)
    # The residual of b = 0; x is the solution so far, r its residual and p the direction of the next step.
    state = materialise(
        through_users(users, above, movies)
        .select("part", "movie_id", "n", "total", F.lit(0.0).alias("x"), (above - F.col("back")).alias("r"))
        .withColumn("p", F.col("r") / (F.col("n") + F.lit(penalty)))
    )
    scaled = F.col("r") * F.col("r") / (F.col("n") + F.lit(penalty))
    size = state.agg(F.sum(F.col("r") * F.col("r")).alias("r2"), F.sum(scaled).alias("rz")).first()
    passes = 0
    # The equations' least eigenvalue is at least the penalty, so this bounds the error of every b.
    while (size.r2 or 0.0) ** 0.5 > penalty * tolerance:
        if passes == MOST_PASSES:
            grid.unpersist()
            raise RuntimeError(f"scores are not within {tolerance} after {passes} passes; allow a larger tolerance")
        passes += 1
        directed = sums_over_ratings(grid, send(state, "movies", "movie_id", "p", parts), "users", parts)
        image = (F.col("n") + F.lit(penalty)) * F.col("p") - F.col("back")
        moved = through_users(with_sums(users, directed, "user_id", "sum"), F.col("sum"), state)
        moved = materialise(moved.withColumn("image", image).drop("back"))
        step = size.rz / moved.agg(F.sum(F.col("p") * F.col("image"))).first()[0]
        moved = moved.withColumns({"x": F.col("x") + F.lit(step) * F.col("p"), "r": F.col("r") - F.lit(step) * F.col("image")})
        before, size = size, moved.agg(F.sum(F.col("r") * F.col("r")).alias("r2"), F.sum(scaled).alias("rz")).first()
        turn = F.col("r") / (F.col("n") + F.lit(penalty)) + F.lit(size.rz / before.rz) * F.col("p")
        state = moved.withColumn("p", turn).drop("image")
    grid.unpersist()
    return state.select(
        "movie_id",
        F.col("n").alias("n_ratings"),
        (F.col("total") / F.col("n")).alias("mean_rating"),
        (F.lit(mean) + F.col("x")).alias("adjusted_score"),
    )
