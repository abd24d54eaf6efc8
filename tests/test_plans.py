"""Physical plans stay JVM-side, push filters and projections into the scan,
and never build a Cartesian product."""

import pytest

from starmart import jobs
from starmart.plans.quality import review_failures
from starmart.sources.tables import Sources


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


HEAVY = ["fact_user", "business_profile_by_category", "fact_business_stage", "bridge_category",
         "tip_sentiment_scores", "monthly_review_volume", "elite_vs_regular_ratings",
         "quarantine_invalid_reviews", "mutual_friend_counts", "top_businesses_by_city",
         "user_friend_edges", "tip_profile_by_business", "business_hours_profile",
         "source_validation_report", "dim_category", "approx_two_hop_reach"]


@pytest.mark.parametrize("name", HEAVY)
def test_no_python_or_cartesian(spark, small_dir, name):
    text = plan_text(getattr(jobs, name)(spark, small_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, bad


def test_scan_prunes_columns_and_pushes_filters(spark, small_dir):
    df = jobs.monthly_review_volume(spark, small_dir)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(date)]" in text
    assert "ReadSchema: struct<user_id:string,stars:int,date:timestamp>" in text


def test_quarantine_reads_review_text_once(spark, small_dir):
    src = Sources(spark, small_dir)
    plan = plan_text(review_failures(src.reviews, src.members, src.businesses))
    assert sum("FileScan" in line and "text#" in line for line in plan.splitlines()) == 1
