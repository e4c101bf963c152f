"""The reports, each computed straight from a folder of source tables.

These build only the pieces of the star schema a report needs: play reports read daily
plays (without the user-version lookup) unless they need the version, and the monthly
active user count reads raw plays of known tracks, since repeats cannot change a distinct
count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import reports
from encore.operators.dimensions import DEFAULT_AS_OF, as_date
from encore.operators.facts import distinct_plays
from encore.plans.star import Star
from encore.sources.tables import SourceTables


def monthly_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct listeners per calendar month of play."""
    return reports.monthly_active_users(Star(spark, folder).known_track_plays)


def monthly_revenue(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Plan fees of subscription facts per calendar month."""
    return reports.monthly_revenue(Star(spark, folder, as_of).priced_subscriptions)


def monthly_revenue_by_plan(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Plan fees of subscription facts per calendar month and plan."""
    return reports.monthly_revenue(Star(spark, folder, as_of).priced_subscriptions, by_plan=True)


def top_tracks(spark: SparkSession, folder: str, lo="2023-01-01", hi="2023-12-31", k: int = 10) -> DataFrame:
    """The k most-played tracks between two dates, ranked."""
    src = SourceTables(spark, folder)
    # Copies of a play agree on its date, so the filter may run first and reach the scan.
    plays = src["plays"].where(F.col("date").between(as_date(lo), as_date(hi)))
    return reports.top_tracks(distinct_plays(plays), src["tracks"], lo, hi, k)


def revenue_by_artist(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Fees credited to artists through the plays under each subscription version."""
    star = Star(spark, folder, as_of)
    return reports.revenue_by_artist(star.priced_subscriptions, star.versioned_plays, star.src["tracks"], star.src["artists"])


def user_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct listeners and listening seconds per calendar month."""
    return reports.user_engagement(Star(spark, folder).daily_plays)


def plan_performance(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Distinct subscribers and fee total per plan."""
    star = Star(spark, folder, as_of)
    return reports.plan_performance(star.priced_subscriptions, star.dim_plan)


def user_growth(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Listeners per calendar month of their latest payment."""
    return reports.user_growth(Star(spark, folder, as_of).dim_user)


def user_growth_first_payment(spark: SparkSession, folder: str) -> DataFrame:
    """New paying listeners per calendar month of their first payment."""
    star = Star(spark, folder)
    return reports.user_growth_first_payment(star.src["listeners"], star.src["payments"])


def artist_popularity_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Plays per artist name and calendar month."""
    star = Star(spark, folder)
    return reports.artist_popularity_trend(distinct_plays(star.src["plays"]), star.src["tracks"], star.src["artists"])


def listener_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each first-payment month's listeners who still play in each later month."""
    src = SourceTables(spark, folder)
    return reports.listener_cohort_retention(src["listeners"], src["payments"], src["plays"], src["tracks"])


def plan_switches(spark: SparkSession, folder: str) -> DataFrame:
    """Listeners per month who moved from one plan to another."""
    src = SourceTables(spark, folder)
    return reports.plan_switches(src["payments"], src["listeners"], src["subscription_plans"])
