"""Active listeners of any period, yearly reviews and subscriber survival over a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.operators import activity, survival
from encore.operators.dimensions import DEFAULT_AS_OF, as_date, payment_coverage
from encore.operators.facts import daily_plays
from encore.plans.star import Star
from encore.sources import store
from encore.sources.tables import SourceTables


def active_listeners_any_period(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Distinct listeners of the last 1, 7 and 30 days, for every day.

    Stores the summary behind them as a new version under ``out`` (by default a fresh
    folder); ``listeners_between`` answers any other period from it.
    """
    root = out or store.fresh_folder(spark, "listening-returns")
    name, target = store.new_version(root)
    activity.listening_returns(Star(spark, folder).known_track_plays).write.mode("errorifexists").parquet(target)
    store.commit_version(spark, root, name)
    return activity.rolling_listeners(spark.read.parquet(target))


def listeners_between(spark: SparkSession, root: str, first, last) -> DataFrame:
    """Distinct listeners between two days, both included, from the newest stored summary alone."""
    stored = store.current_version(spark, root)
    if stored is None:
        raise FileNotFoundError(f"no summary of listeners is stored under {root}")
    return activity.listeners_between(spark.read.parquet(stored), first, last)


def listener_year_review(spark: SparkSession, folder: str, year: int = 2024) -> DataFrame:
    """Every listener's plays, listening time, favourite artists and standing in one year."""
    src = SourceTables(spark, folder)
    # Copies of a play agree on its date, so the filter may run first and reach the scan.
    plays = src["plays"].where(src["plays"]["date"].between(as_date(f"{year}-01-01"), as_date(f"{year}-12-31")))
    totals = activity.track_totals(daily_plays(plays, src["tracks"]), src["listeners"])
    return activity.year_review(store.materialize(totals, "track-totals"), src["tracks"], src["artists"])


def subscriber_survival(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Share of each plan's new listeners who stay covered for longer than a number of days."""
    src = SourceTables(spark, folder)
    coverage = payment_coverage(src["payments"], src["subscription_plans"])
    return survival.survival(survival.first_stays(coverage, src["listeners"], as_of))
