"""Distinct listeners of any period, and every listener's year in review.

Distinct counts of two periods cannot be added, so most summaries of them are sets or
sketches that grow with the listeners.  Here every day on which a listener plays is counted
under that day and the listener's previous one.  A listener who plays within a period has
exactly one day in it whose previous day lies before it, so adding such counts gives the
exact number of listeners.  The summary has at most one row per pair of days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.operators.dimensions import as_date
from encore.operators.facts import DAILY_PLAYS_SQL

SPANS = (1, 7, 30)
FAVOURITES = 5


def listening_returns(play_days: DataFrame) -> DataFrame:
    """How many listeners played on ``date`` and last played on ``previous_date`` before (NULL: never).

    ``play_days`` needs ``userid`` and ``date``; repeated plays change nothing.  A listener's
    window holds distinct days, so the calendar bounds it.
    """
    days = play_days.select("userid", "date").dropna().distinct()
    previous = F.lag("date").over(Window.partitionBy("userid").orderBy("date"))
    return days.withColumn("previous_date", previous).groupBy("date", "previous_date").agg(F.count(F.lit(1)).alias("listeners"))


def listeners_between(returns: DataFrame, first, last) -> DataFrame:
    """One row with the number of distinct listeners from day ``first`` to day ``last``, both included."""
    within = F.col("date").between(as_date(first), as_date(last))
    new = F.col("previous_date").isNull() | (F.col("previous_date") < as_date(first))
    return returns.where(within & new).agg(F.coalesce(F.sum("listeners"), F.lit(0)).alias("listeners"))


def rolling_listeners(returns: DataFrame, spans: tuple[int, ...] = SPANS) -> DataFrame:
    """``date`` and, for every span, the distinct listeners of that many days up to the date.

    A day counts from when the previous one has left the span until it leaves the span
    itself, so every row of the summary adds one rise and one fall, whatever the span.
    """
    moves = []
    for days in spans:
        rise = F.greatest("date", F.date_add("previous_date", days))
        moves.append(F.struct(F.lit(days).alias("span"), rise.alias("day"), F.col("listeners").alias("n")))
        moves.append(F.struct(F.lit(days).alias("span"), F.date_add("date", days).alias("day"), (-F.col("listeners")).alias("n")))
    moved = returns.select(F.explode(F.array(*moves)).alias("m")).groupBy(F.col("m.day").alias("date"))
    moved = moved.agg(*(F.sum(F.when(F.col("m.span") == days, F.col("m.n"))).alias(f"active_{days}") for days in spans))
    calendar = returns.agg(F.min("date").alias("a"), F.max("date").alias("b")).select(F.explode(F.sequence("a", "b")).alias("date"))
    upto = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return calendar.join(moved, "date", "left").select("date", *(F.coalesce(F.sum(f"active_{d}").over(upto), F.lit(0)).alias(f"active_{d}") for d in spans))


def track_totals(daily: DataFrame, listeners: DataFrame) -> DataFrame:
    """Plays and listening seconds per known listener and track."""
    known = daily.join(listeners.select("userid"), "userid", "left_semi")
    return known.groupBy("userid", "trackid").agg(F.sum("playcount").alias("plays"), F.sum("listeningtime").alias("seconds"))


def year_review(per_track: DataFrame, tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """One row per listener with plays: totals, favourite artists and the share of listeners with fewer plays.

    ``per_track`` comes from ``track_totals``.  Places among all listeners are taken from a
    count of listeners per total, so only one row per distinct total is sorted in one task.
    """
    totals = per_track.groupBy("userid").agg(
        F.sum("plays").alias("totalplays"), F.sum("seconds").alias("listeningtime"), F.count_if(F.col("plays") > 0).alias("tracks")
    ).where("totalplays > 0")
    fewer = Window.orderBy("totalplays").rowsBetween(Window.unboundedPreceding, -1)
    places = totals.groupBy("totalplays").agg(F.count(F.lit(1)).alias("n"))
    ahead = F.coalesce(F.sum("n").over(fewer), F.lit(0)) / F.sum("n").over(Window.partitionBy())
    places = places.select("totalplays", ahead.alias("ahead_of"))

    owned = tracks.select("trackid", "artistid").join(artists.select("artistid"), "artistid", "left_semi")
    liked = per_track.join(owned, "trackid").groupBy("userid", "artistid").agg(F.sum("plays").alias("plays")).where("plays > 0")
    place = F.row_number().over(Window.partitionBy("userid").orderBy(F.desc("plays"), "artistid"))
    liked = liked.withColumn("place", place).where(F.col("place") <= FAVOURITES).groupBy("userid")
    liked = liked.agg(F.array_sort(F.collect_list(F.struct("place", "artistid")))["artistid"].alias("top_artists"))
    none = F.array().cast("array<bigint>")
    return totals.join(places, "totalplays").join(liked, "userid", "left").select(
        "userid", "totalplays", "listeningtime", "tracks", F.coalesce("top_artists", none).alias("top_artists"), "ahead_of"
    )


# ---------------------------------------------------------------------------------------
# The same results stated in SQL for DuckDB, over the source tables registered as views
# under their names; the tests compare each Spark result with its statement.

ROLLING_LISTENERS_SQL = """
WITH a AS (SELECT DISTINCT userid, date FROM plays WHERE trackid IN (SELECT trackid FROM tracks)),
c AS (SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM a)
SELECT c.date, COUNT(DISTINCT userid) FILTER (a.date = c.date) AS active_1,
       COUNT(DISTINCT userid) FILTER (a.date > c.date - 7) AS active_7, COUNT(DISTINCT userid) AS active_30
FROM c LEFT JOIN a ON a.date BETWEEN c.date - 29 AND c.date GROUP BY c.date
"""

YEAR_REVIEW_SQL = f"""
WITH d AS (SELECT x.*, t.artistid FROM ({DAILY_PLAYS_SQL}) x JOIN tracks t USING (trackid)
           WHERE year(date) = 2024 AND userid IN (SELECT userid FROM listeners)),
u AS (SELECT userid, SUM(playcount) AS totalplays, SUM(listeningtime) AS listeningtime FROM d GROUP BY userid HAVING SUM(playcount) > 0),
k AS (SELECT userid, COUNT(*) AS tracks FROM (SELECT userid, trackid FROM d GROUP BY ALL HAVING SUM(playcount) > 0) GROUP BY userid),
f AS (SELECT userid, artistid, row_number() OVER (PARTITION BY userid ORDER BY SUM(playcount) DESC, artistid) AS place
      FROM d WHERE artistid IN (SELECT artistid FROM artists) GROUP BY userid, artistid HAVING SUM(playcount) > 0),
b AS (SELECT userid, list(artistid ORDER BY place) AS top_artists FROM f WHERE place <= 5 GROUP BY userid)
SELECT u.userid, CAST(totalplays AS BIGINT) AS totalplays, CAST(listeningtime AS BIGINT) AS listeningtime, tracks,
       coalesce(top_artists, []) AS top_artists, (rank() OVER (ORDER BY totalplays) - 1) / COUNT(*) OVER () AS ahead_of
FROM u JOIN k USING (userid) LEFT JOIN b USING (userid)
"""
