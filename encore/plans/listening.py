"""Play-log jobs over a folder of source tables: hygiene, lateness and sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.operators import plays as play_ops
from encore.operators import sketches
from encore.plans.star import Star
from encore.sources import store
from encore.sources.tables import SourceTables


def dedupe_plays(spark: SparkSession, folder: str) -> DataFrame:
    """One row per play, from its first arrival."""
    return play_ops.dedupe_plays(SourceTables(spark, folder)["plays"])


def late_play_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per listening month: plays, late plays and the greatest delay in days."""
    return play_ops.late_play_summary(SourceTables(spark, folder)["plays"])


def quarantine_invalid_plays(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the quarantined plays to their own table and return that table.

    ``out`` is the folder to write; by default a fresh folder under the work root.
    """
    src = SourceTables(spark, folder)
    _, bad = play_ops.quarantine_invalid_plays(src["plays"], src["tracks"], src["listeners"])
    target = out or store.fresh_folder(spark, "quarantined_plays")
    bad.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def approx_monthly_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct listeners per month (HyperLogLog)."""
    return sketches.approx_monthly_active_users(Star(spark, folder).known_track_plays)


def approx_artist_listeners(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct listeners per artist (HyperLogLog)."""
    src = SourceTables(spark, folder)
    return sketches.approx_artist_listeners(src["plays"], src["tracks"], src["artists"])


def approx_top_tracks(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Estimated k most-played tracks ."""
    src = SourceTables(spark, folder)
    return sketches.approx_top_tracks(src["plays"], src["tracks"], k)
