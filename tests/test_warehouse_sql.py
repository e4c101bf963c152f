"""Each warehouse table and report equals its SQL statement, run by DuckDB on the same files."""

import pytest

from encore.operators import dimensions, facts, reports
from encore.plans import reporting, star
from tests.conftest import assert_same

CASES = [
    ("first_payment_date", star.first_payment_date, dimensions.FIRST_PAYMENT_DATE_SQL),
    ("latest_payment", star.latest_payment, dimensions.LATEST_PAYMENT_SQL),
    ("last_known_payment_terms", star.last_known_payment_terms, dimensions.LAST_KNOWN_PAYMENT_TERMS_SQL),
    ("payment_coverage", star.payment_coverage, dimensions.PAYMENT_COVERAGE_SQL),
    ("dim_user", star.dim_user, dimensions.DIM_USER_SQL),
    ("dim_user_history", star.dim_user_history, dimensions.DIM_USER_HISTORY_SQL),
    ("dim_artist", star.dim_artist, dimensions.DIM_ARTIST_SQL),
    ("dim_album", star.dim_album, dimensions.DIM_ALBUM_SQL),
    ("dim_track", star.dim_track, dimensions.DIM_TRACK_SQL),
    ("calendar_bounds", star.calendar_bounds, dimensions.CALENDAR_BOUNDS_SQL),
    ("dim_time", star.dim_time, dimensions.DIM_TIME_SQL),
    ("dim_plan", star.dim_plan, dimensions.DIM_PLAN_SQL),
    ("fact_streaming", star.fact_streaming, facts.FACT_STREAMING_SQL),
    ("subscription_term", star.subscription_term, facts.SUBSCRIPTION_TERM_SQL),
    ("fact_subscription", star.fact_subscription, facts.FACT_SUBSCRIPTION_SQL),
    ("fact_play", star.fact_play, facts.FACT_PLAY_SQL),
    ("monthly_active_users", reporting.monthly_active_users, reports.MONTHLY_ACTIVE_USERS_SQL),
    ("monthly_revenue", reporting.monthly_revenue, reports.MONTHLY_REVENUE_SQL),
    ("monthly_revenue_by_plan", reporting.monthly_revenue_by_plan, reports.MONTHLY_REVENUE_BY_PLAN_SQL),
    ("top_tracks", reporting.top_tracks, reports.TOP_TRACKS_SQL),
    ("revenue_by_artist", reporting.revenue_by_artist, reports.REVENUE_BY_ARTIST_SQL),
    ("user_engagement", reporting.user_engagement, reports.USER_ENGAGEMENT_SQL),
    ("plan_performance", reporting.plan_performance, reports.PLAN_PERFORMANCE_SQL),
    ("user_growth", reporting.user_growth, reports.USER_GROWTH_SQL),
    ("user_growth_first_payment", reporting.user_growth_first_payment, reports.USER_GROWTH_FIRST_PAYMENT_SQL),
    ("artist_popularity_trend", reporting.artist_popularity_trend, reports.ARTIST_POPULARITY_TREND_SQL),
    ("listener_cohort_retention", reporting.listener_cohort_retention, reports.LISTENER_COHORT_RETENTION_SQL),
    ("plan_switches", reporting.plan_switches, reports.PLAN_SWITCHES_SQL),
]


@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_matches_reference_sql(spark, request, folder, name, build, sql):
    path = request.getfixturevalue(folder)
    assert_same(build(spark, path), path, sql)
