"""Artist groups and track recommendations over a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import recommendations
from encore.operators.dimensions import as_date
from encore.sources.tables import SourceTables


def group_artists_by_audience(spark: SparkSession, folder: str, before="2024-12-01") -> DataFrame:
    """A group for every artist whose tracks known listeners saved before a day."""
    src = SourceTables(spark, folder)
    owned = src["tracks"].select("trackid", "artistid").join(src["artists"].select("artistid"), "artistid", "left_semi")
    saves = src["saved_tracks"].where(F.col("saved_on") < as_date(before)).join(src["listeners"].select("userid"), "userid", "left_semi")
    return recommendations.audience_groups(saves.join(owned, "trackid").select("userid", "artistid"))


def recommend_tracks(spark: SparkSession, folder: str, before="2024-12-01", k: int = 10) -> DataFrame:
    """Tracks that each active listener does not know yet and may save next."""
    names = ("saved_tracks", "plays", "track_likes", "tracks", "listeners")
    return recommendations.recommend(*(SourceTables(spark, folder)[n] for n in names), before, k)
