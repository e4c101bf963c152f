"""Money reports over a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.operators import accounting, reports
from encore.plans.star import Star
from encore.sources.tables import SourceTables


def allocate_artist_royalties(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's subscription revenue split among artists by their plays."""
    star = Star(spark, folder)
    revenue = reports.monthly_revenue(star.priced_subscriptions)
    return accounting.artist_royalties(revenue, star.daily_plays, star.src["tracks"], star.src["artists"])


def recognize_revenue(spark: SparkSession, folder: str, through="2024-12-31") -> DataFrame:
    """Money billed, earned and deferred per month."""
    src = SourceTables(spark, folder)
    return accounting.recognized_revenue(src["payments"], src["subscription_plans"], through)
