"""Physical plans: no Python in the hot path, bounded top-k, pruned scans."""

from __future__ import annotations

import pytest

from marquee import jobs
from marquee.plans import suite
from marquee.sources.storage import materialise
from marquee.sources.tables import load_tables


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


@pytest.mark.parametrize(
    "name",
    ["top_rated_overall", "top_by_age_band", "top_by_season", "top_per_gender", "top_per_genre",
     "top_by_every_season", "genre_counts_by_season", "enriched_ratings", "quarantine_delivered_lines"],
)
def test_no_python_evaluation(spark, folder, name):
    plan = plan_of(getattr(jobs, name)(spark, folder))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_overall_top_k_never_sorts_everything(spark, folder):
    assert "TakeOrderedAndProject" in plan_of(jobs.top_rated_overall(spark, folder))


@pytest.mark.parametrize("name", ["top_per_genre", "top_per_gender", "top_by_every_age_band", "top_by_rating_month"])
def test_per_group_top_k_limits_before_the_shuffle(spark, folder, name):
    df = getattr(jobs, name)(spark, folder)
    df.collect()
    assert "WindowGroupLimit" in df._jdf.queryExecution().executedPlan().toString() or "WindowGroupLimit" in plan_of(df)


def test_scans_read_only_needed_columns(spark, folder):
    import re

    def ratings_schemas(df):
        return set(re.findall(r"ratings.parquet\].*?ReadSchema: (struct<[^>]*>)", plan_of(df)))

    assert ratings_schemas(jobs.top_by_age_band(spark, folder)) == {"struct<user_id:bigint,movie_id:bigint>"}
    assert ratings_schemas(jobs.top_rated_overall(spark, folder)) == {"struct<movie_id:bigint,rating:int>"}


def test_suite_reads_ratings_once(spark, folder):
    ratings, users, movies = load_tables(spark, folder)
    profile = materialise(suite.movie_profile(ratings, users))
    plan = plan_of(suite.suite_from_profile(profile, movies))
    assert "ratings.parquet" not in plan
