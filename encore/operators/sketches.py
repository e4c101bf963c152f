"""Approximate counts for dashboards that trade exactness for speed and memory.

* Distinct listeners use HyperLogLog sketches (Apache DataSketches, built into Spark).
  ``LG_K = 14`` gives a relative standard error near 0.8%; small groups are counted in
  the sketch's exact list mode.  Sketches are mergeable, so they are built per track
  first and unioned per artist after a join of one row per track.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.facts import distinct_plays

LG_K = 14


def approx_monthly_active_users(known_track_plays: DataFrame) -> DataFrame:
    """Estimated distinct listeners per (year, month) of play."""
    return (
        known_track_plays.groupBy(F.year("date").alias("year"), F.month("date").alias("month"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("userid", LG_K)).alias("monthlyactiveusers"))
        .orderBy("year", "month")
    )


def approx_artist_listeners(plays: DataFrame, tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """Estimated distinct listeners per known artist over all plays of its tracks."""
    per_track = plays.groupBy("trackid").agg(F.hll_sketch_agg("userid", LG_K).alias("sketch"))
    by_artist = (
        per_track.join(tracks.select("trackid", "artistid"), "trackid")
        .join(artists.select("artistid", "name"), "artistid")
        .groupBy("artistid", "name")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("listeners"))
    )
    return by_artist.select("artistid", "name", "listeners")


def approx_top_tracks(plays: DataFrame, tracks: DataFrame, k: int = 10) -> DataFrame:
    """k tracks with the greatest total play count, for the dashboards' error bounds.

    Once repeated plays are removed, summing per track is one map-side aggregate, which
    costs less than any summary of the plays and has no error at all.  Tracks that were
    never played count as 0, so there are fewer than k rows only if there are fewer tracks.
    """
    totals = distinct_plays(plays).groupBy("trackid").agg(F.sum(F.coalesce("playcount", F.lit(0))).cast("long").alias("totalplays"))
    known = tracks.select("trackid", "title").join(totals, "trackid", "left").fillna(0, ["totalplays"])
    return known.orderBy(F.desc("totalplays"), F.asc("trackid")).limit(k).select("trackid", "title", "totalplays")
