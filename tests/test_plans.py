"""Physical-plan properties of the jobs: pruned scans, no products, no row-at-a-time Python."""

from __future__ import annotations

import pytest

from ratings_engine.operators import cohorts
from ratings_engine.plans import jobs

PRODUCTS = ("CartesianProduct", "BroadcastNestedLoopJoin")
ROW_PYTHON = "BatchEvalPython"

JOBS = [
    "most_rated_titles",
    "title_stats",
    "cohort_title_counts",
    "rating_matrix",
    "cosine_distances",
    "match_requests",
    "title_details",
    "isbn_check",
    "orphan_ratings",
    "reader_activity",
    "popularity_threshold_sweep",
    "request_daily_hit_rate",
    "missed_request_titles",
    "editions_of_titles",
    "data_quality_report",
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_product_and_no_row_python(spark, sf001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf001))
    for bad in PRODUCTS:
        assert bad not in plan, name
    assert ROW_PYTHON not in plan, name


def test_scans_read_only_needed_columns(spark, sf001):
    plan = plan_of(jobs.most_rated_titles(spark, sf001))
    assert "ReadSchema: struct<user_id:bigint,isbn:string,rating:double>" in plan
    assert "rated_at" not in plan and "image_url" not in plan


def test_title_filter_reaches_the_catalogue_scan(spark, sf001):
    plan = plan_of(jobs.single_title_stats(spark, sf001))
    assert "EqualTo(title,Feral Lanterns)" in plan


def test_per_cohort_top_n_is_a_group_limit(spark, sf001):
    df = cohorts.cohort_top_titles(jobs.cohort_title_counts(spark, sf001), 3)
    df.collect()
    assert "WindowGroupLimit" in plan_of(df)
