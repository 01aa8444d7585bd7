"""The threshold and the rounded sort key of the best-rated report."""

from __future__ import annotations


from marquee.plans import reports

# item: (fives, fours) — made-up counts chosen to hit each rounding case.
COUNTS = {1: (500, 0), 2: (0, 501), 3: (504, 496), 4: (992, 1008), 5: (100, 700), 6: (135, 865)}


def test_threshold_is_strict_and_ranking_uses_the_formatted_mean(spark):
    rows = []
    for item, (fives, fours) in COUNTS.items():
        rows += [(item, item, 5, 0)] * fives + [(item, item, 4, 0)] * fours
    ratings = spark.createDataFrame(rows, "user_id long, movie_id long, rating int, ts_epoch long")
    movies = spark.createDataFrame([(i, f"Item {i}", "Drama") for i in COUNTS], "movie_id long, title string, genres string")
    got = reports.top_rated_overall(ratings, movies).orderBy("position").collect()
    assert [(r.movie_id, r.avg_rating) for r in got] == [(4, "4.50"), (3, "4.50"), (6, "4.13"), (5, "4.12"), (2, "4.00")]
    assert [r.position for r in got] == [1, 2, 3, 4, 5]
