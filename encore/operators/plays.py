"""Hygiene of the play log: repeated deliveries, lateness and unfit rows.

The log may carry the same play more than once (an exact copy, or a redelivery with a
later ``received_at``); copies agree on every other column.  All operators here group on
``play_id`` first, which spreads rows evenly however skewed users or tracks are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions import floor_div
from encore.operators.spread import spread

PLAY_COLUMNS = ["play_id", "userid", "trackid", "date", "playcount", "received_at"]

# A play counts as late when it arrives this many days or more after its listening day.
LATE_AFTER_DAYS = 2


def dedupe_plays(plays: DataFrame) -> DataFrame:
    """One row per play_id, keeping the first arrival.  Running it twice changes nothing.

    Copies agree apart from ``received_at``; should a redelivery differ, the earliest
    delivery's values are kept.
    """
    values = [F.min_by(c, "received_at").alias(c) for c in PLAY_COLUMNS[1:-1]]
    return spread(plays, "play_id").groupBy("play_id").agg(*values, F.min("received_at").alias("received_at"))


def utc_date(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(floor_div(F.unix_micros(ts), F.lit(86_400_000_000)).cast("int"))


def late_play_summary(plays: DataFrame) -> DataFrame:
    """Per listening month: distinct plays, late plays and the greatest delay in days.

    The delay of a play is the UTC day of its first arrival minus its listening day.
    """
    first = dedupe_plays(plays.select("play_id", "date", "received_at", "userid", "trackid", "playcount"))
    delay = F.datediff(utc_date(F.col("received_at")), F.col("date"))
    return (
        first.select(F.year("date").alias("year"), F.month("date").alias("month"), delay.alias("delay"))
        .groupBy("year", "month")
        .agg(
            F.count(F.lit(1)).alias("plays"),
            F.count(F.when(F.col("delay") >= LATE_AFTER_DAYS, 1)).alias("late_plays"),
            F.max("delay").cast("int").alias("max_delay_days"),
        )
        .orderBy("year", "month")
    )


def classify_plays(plays: DataFrame, tracks: DataFrame, listeners: DataFrame) -> DataFrame:
    """Distinct plays (first arrival) with ``reason``: the first rule they break, or NULL."""
    first = dedupe_plays(plays)
    known_tracks = tracks.select("trackid", F.lit(True).alias("track_ok"))
    known_users = listeners.select("userid", F.lit(True).alias("user_ok"))
    classified = first.join(known_tracks, "trackid", "left").join(known_users, "userid", "left")
    reason = (
        F.when(F.col("track_ok").isNull(), "unknown_track")
        .when(F.col("user_ok").isNull(), "unknown_user")
        .when(F.col("playcount").isNull(), "null_playcount")
        .when(F.col("playcount") <= 0, "zero_playcount")
    )
    return classified.select(*PLAY_COLUMNS, reason.alias("reason"))


def quarantine_invalid_plays(plays: DataFrame, tracks: DataFrame, listeners: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split distinct plays into (loadable, quarantined); quarantined rows carry a reason."""
    classified = classify_plays(plays, tracks, listeners)
    clean = classified.where(F.col("reason").isNull()).drop("reason")
    bad = classified.where(F.col("reason").isNotNull()).select(
        "play_id", "userid", "trackid", "date", "playcount", "reason"
    )
    return clean, bad


# ---------------------------------------------------------------------------------------
# The same results stated in SQL for DuckDB, over the source tables registered as views
# under their names; the tests compare each Spark result with its statement.

FIRST_ARRIVALS_SQL = """
SELECT play_id, userid, trackid, date, playcount, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY play_id ORDER BY received_at) AS rn FROM plays) WHERE rn = 1
"""

DEDUPE_PLAYS_SQL = f"""
SELECT play_id, userid, trackid, date, playcount, timezone('UTC', received_at) AS received_at
FROM ({FIRST_ARRIVALS_SQL})
"""

LATE_PLAY_SUMMARY_SQL = f"""
WITH first AS ({FIRST_ARRIVALS_SQL}),
d AS (SELECT date, CAST(CAST(timezone('UTC', received_at) AS DATE) - date AS INTEGER) AS delay FROM first)
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       COUNT(*) AS plays, COUNT(*) FILTER (WHERE delay >= 2) AS late_plays,
       CAST(max(delay) AS INTEGER) AS max_delay_days
FROM d GROUP BY 1, 2
"""

QUARANTINE_INVALID_PLAYS_SQL = f"""
WITH first AS ({FIRST_ARRIVALS_SQL}),
j AS (
  SELECT f.*, CASE
    WHEN f.trackid NOT IN (SELECT trackid FROM tracks) THEN 'unknown_track'
    WHEN f.userid NOT IN (SELECT userid FROM listeners) THEN 'unknown_user'
    WHEN f.playcount IS NULL THEN 'null_playcount'
    WHEN f.playcount <= 0 THEN 'zero_playcount' END AS reason
  FROM first f)
SELECT play_id, userid, trackid, date, playcount, reason FROM j WHERE reason IS NOT NULL
"""
