"""A key holding a third of all rows is spread over many tasks, with unchanged results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marquee.operators.aggregates import joined_counts
from marquee.operators.joins import weighted_users
from marquee.operators.skew import split_join
from marquee.plans import suite
from marquee.sources.tables import load_tables

from compare import as_bag

HOT_USER = 7


@pytest.fixture(scope="module")
def skewed(spark, data_root):
    ratings, users, movies = load_tables(spark, f"{data_root}/sf0.01")
    # Made-up skew: a third of the ratings are reassigned to one user.
    hot = ratings.withColumn(
        "user_id", F.when(F.xxhash64("movie_id", "ts_epoch", "rating") % 3 == 0, F.lit(HOT_USER)).otherwise(F.col("user_id"))
    )
    return hot, users, movies


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_split_join_equals_plain_join(skewed, how):
    ratings, users, _ = skewed
    small = weighted_users(users)
    assert as_bag(split_join(ratings, small, "user_id", how).collect()) == as_bag(
        ratings.join(small, "user_id", how).collect()
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_hot_user_is_split_over_tasks(spark, skewed, how):
    ratings, users, _ = skewed
    # As at scale: the dimension is too large to broadcast and partitions exceed the threshold.
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        # Partitions are split between the outputs of several map tasks.
        joined = split_join(ratings.repartition(8), weighted_users(users), "user_id", how)
        joined.collect()
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k in settings:
            spark.conf.unset(k)
    assert "skew=true" in plan


def test_reports_on_skewed_input_match_the_plain_join(skewed):
    ratings, users, movies = skewed
    got = joined_counts(ratings, users, movies, user_attrs=["gender"])
    plain = (
        ratings.where("user_id IS NOT NULL AND movie_id IS NOT NULL")
        .join(users.where("user_id IS NOT NULL"), "user_id")
        .join(movies.where("movie_id IS NOT NULL"), "movie_id")
        .groupBy("gender", "movie_id", "title")
        .agg(F.count(F.lit(1)).alias("n_ratings"))
    )
    assert as_bag(got.collect()) == as_bag(plain.collect())
    profile = suite.movie_profile(ratings, users)
    assert profile.agg(F.sum("n_scores")).first()[0] == ratings.where("movie_id IS NOT NULL AND rating IS NOT NULL").count()
