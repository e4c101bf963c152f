"""Physical plans stay on the JVM and never pair two large inputs."""

import pytest

from encore.plans import integrity, listening, reporting, star

# Query builders whose plans are checked, by name.
BUILDERS = {
    "fact_play": star.fact_play,
    "fact_subscription": star.fact_subscription,
    "dim_user_history": star.dim_user_history,
    "monthly_active_users": reporting.monthly_active_users,
    "revenue_by_artist": reporting.revenue_by_artist,
    "user_engagement": reporting.user_engagement,
    "artist_popularity_trend": reporting.artist_popularity_trend,
    "plan_performance": reporting.plan_performance,
    "late_play_summary": listening.late_play_summary,
    "subscription_coverage_spans": integrity.subscription_coverage_spans,
    "audit_foreign_keys": integrity.audit_foreign_keys,
}

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(BUILDERS))
def test_no_pairs_and_no_python(spark, sf, name):
    text = plan_text(BUILDERS[name](spark, sf))
    for node in FORBIDDEN:
        assert node not in text, (name, node)


def test_play_scan_reads_only_needed_columns(spark, sf):
    text = plan_text(reporting.monthly_active_users(spark, sf))
    scans = [line for line in text.splitlines() if "FileScan parquet" in line and "plays.parquet" in line]
    assert scans and all("received_at" not in s and "playcount" not in s for s in scans)


def test_date_filter_reaches_the_scan(spark, sf):
    text = plan_text(reporting.top_tracks(spark, sf))
    scans = [line for line in text.splitlines() if "FileScan parquet" in line and "plays.parquet" in line]
    pushed = [s.split("PushedFilters: [")[1].split("]")[0] for s in scans]
    assert pushed and all("GreaterThanOrEqual(date" in p and "LessThanOrEqual(date" in p for p in pushed)
