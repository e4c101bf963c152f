"""Publishing the eight warehouse reports, and restating only the months late plays touch."""

from __future__ import annotations

import calendar
import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import reports
from encore.operators.dimensions import DEFAULT_AS_OF
from encore.operators.facts import daily_plays
from encore.plans.star import Star
from encore.sources import store

REPORT_NAMES = [
    "monthly_active_users", "monthly_revenue", "top_tracks", "revenue_by_artist",
    "user_engagement", "plan_performance", "user_growth", "artist_popularity_trend",
]


def star_reports(star: Star, lo="2023-01-01", hi="2023-12-31", k: int = 10) -> dict[str, DataFrame]:
    """The eight reports over a star built in the same plan."""
    tracks, artists = star.src["tracks"], star.src["artists"]
    return {
        "monthly_active_users": reports.monthly_active_users(star.known_track_plays),
        "monthly_revenue": reports.monthly_revenue(star.priced_subscriptions),
        "top_tracks": reports.top_tracks(star.daily_plays, tracks, lo, hi, k),
        "revenue_by_artist": reports.revenue_by_artist(star.priced_subscriptions, star.versioned_plays, tracks, artists),
        "user_engagement": reports.user_engagement(star.daily_plays),
        "plan_performance": reports.plan_performance(star.priced_subscriptions, star.dim_plan),
        "user_growth": reports.user_growth(star.dim_user),
        "artist_popularity_trend": reports.artist_popularity_trend(star.daily_plays, tracks, artists),
    }


def warehouse_reports(tables: dict[str, DataFrame], lo="2023-01-01", hi="2023-12-31", k: int = 10) -> dict[str, DataFrame]:
    """The eight reports over a stored warehouse (``plans.warehouse.read_warehouse``)."""
    daily = reports.with_play_dates(tables["fact_play"], tables["dim_time"])
    tracks = tables["dim_track"].select("trackid", "title", "artistid")
    artists = tables["dim_artist"]
    return {
        "monthly_active_users": reports.monthly_active_users(daily),
        "monthly_revenue": reports.monthly_revenue(tables["fact_subscription"]),
        "top_tracks": reports.top_tracks(daily, tracks, lo, hi, k),
        "revenue_by_artist": reports.revenue_by_artist(tables["fact_subscription"], tables["fact_play"], tracks, artists),
        "user_engagement": reports.user_engagement(daily),
        "plan_performance": reports.plan_performance(tables["fact_subscription"], tables["dim_plan"]),
        "user_growth": reports.user_growth(tables["dim_user"]),
        "artist_popularity_trend": reports.artist_popularity_trend(daily, tracks, artists),
    }


def publish(spark: SparkSession, frames: dict[str, DataFrame], base: str) -> DataFrame:
    """Write each report to its own folder of a new version, then switch readers to it.

    Earlier output is replaced only once every report of the new version is written.
    Returns (report_name, row_count), counted while writing.
    """
    name, folder = store.new_version(base)
    counts = [(r, store.write_counted(frames[r], f"{folder}/{r}")) for r in REPORT_NAMES]
    store.commit_version(spark, base, name)
    return spark.createDataFrame(counts, "report_name string, row_count long")


def publish_reports(
    spark: SparkSession, folder: str, base: str | None = None, as_of=DEFAULT_AS_OF,
    lo="2023-01-01", hi="2023-12-31", k: int = 10,
) -> DataFrame:
    """Compute the eight reports from the tables of ``folder`` and publish them under ``base``.

    Daily plays feed four reports and priced subscriptions three, so both are written
    once to the work folder and read back, instead of being recomputed per report.
    """
    base = base or store.fresh_folder(spark, "reports")
    star = Star(spark, folder, as_of)
    star.daily_plays = store.materialize(star.daily_plays, "daily-plays")
    star.priced_subscriptions = store.materialize(star.priced_subscriptions, "priced-subscriptions")
    return publish(spark, star_reports(star, lo, hi, k), base)


def touched_months(new_plays: DataFrame) -> list[tuple[int, int]]:
    """(year, month) of every listening day among newly received plays.

    At most one row per calendar month reaches the driver, whatever the volume.
    """
    rows = new_plays.select(F.year("date").alias("y"), F.month("date").alias("m")).distinct().collect()
    return sorted((r["y"], r["m"]) for r in rows)


def month_filter(months: list[tuple[int, int]]):
    """A date predicate for whole months, written as ranges so Parquet can skip row groups."""
    ranges = [
        F.col("date").between(F.lit(dt.date(y, m, 1)), F.lit(dt.date(y, m, calendar.monthrange(y, m)[1])))
        for y, m in months
    ]
    return reduce(lambda a, b: a | b, ranges) if ranges else F.lit(False)


def restate_user_engagement(plays: DataFrame, tracks: DataFrame, new_plays: DataFrame) -> DataFrame:
    """user_engagement rows, over all plays, of the months that new plays touch only."""
    months = touched_months(new_plays)
    return reports.user_engagement(daily_plays(plays.where(month_filter(months)), tracks))


def replace_months(stored: DataFrame, restated: DataFrame) -> DataFrame:
    """The stored report with the restated months replaced; other months untouched."""
    return stored.join(restated.select("year", "month"), ["year", "month"], "left_anti").unionByName(restated)
