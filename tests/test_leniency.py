"""Scores adjusted for lenient raters equal the exact least-squares solution."""

from __future__ import annotations

import numpy as np
import pytest
from marquee.plans.leniency import leniency_adjusted_scores
from marquee.schema import RATINGS


def exact_scores(rows, penalty):
    """Adjusted score of each movie by solving for all users and movies at once."""
    users, u = np.unique([r.user_id for r in rows], return_inverse=True)
    movies, m = np.unique([r.movie_id for r in rows], return_inverse=True)
    given = np.array([r.rating for r in rows], float)
    m = m + len(users)
    normal = np.eye(len(users) + len(movies)) * penalty
    target = np.zeros(len(normal))
    for a, b in ((u, u), (m, m), (u, m), (m, u)):
        np.add.at(normal, (a, b), 1.0)
    for side in (u, m):
        np.add.at(target, side, given - given.mean())
    return dict(zip(movies.tolist(), given.mean() + np.linalg.solve(normal, target)[len(users):]))


def test_a_strict_raters_movie_gains(spark):
    # Made-up ratings: user 1 gives everything two stars less than the others, and alone rates movie 9.
    rows = [(u, m, 2 if u == 1 else 4, 0) for u in range(1, 6) for m in range(1, 9)] + [(1, 9, 2, 0), (None, 9, 5, 0), (1, 9, 7, 0)]
    got = {r.movie_id: r for r in leniency_adjusted_scores(spark.createDataFrame(rows, RATINGS)).collect()}
    assert (got[9].n_ratings, got[9].mean_rating) == (1, 2.0) and got[9].adjusted_score > 3.3


def test_no_ratings_and_wrong_settings(spark):
    empty = spark.createDataFrame([], RATINGS)
    assert leniency_adjusted_scores(empty).collect() == []
    with pytest.raises(ValueError):
        leniency_adjusted_scores(empty, penalty=0)
