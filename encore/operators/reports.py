"""The warehouse reports.

Play reports take *daily plays*: one row per (userid, trackid, date) of distinct plays of
known tracks, with ``playcount`` and ``listeningtime`` (``facts.daily_plays``, or a stored
``fact_play`` joined to its calendar with ``with_play_dates``).  Subscription reports take
``fact_subscription``.  Every report aggregates before it joins a dimension, so joins see
one row per group rather than one per fact row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.operators.dimensions import DIM_USER_SQL, as_date, dated_payments, first_payment_date
from encore.operators.facts import DAILY_PLAYS_SQL, FACT_PLAY_SQL, FACT_SUBSCRIPTION_SQL, of_known_tracks
from encore.operators.spread import spread


def with_play_dates(fact_play: DataFrame, calendar: DataFrame) -> DataFrame:
    """A stored fact_play with the calendar day of its ``dateid`` (a broadcast-size join)."""
    return fact_play.join(calendar.select("dateid", "date"), "dateid")


def _ym(col: str = "date"):
    return F.year(col).alias("year"), F.month(col).alias("month")


def _listener_months(plays: DataFrame, *columns: str) -> DataFrame:
    """Year, month and listener of every row, with the rows of one listener and month together."""
    return spread(plays.select("userid", *_ym(), *columns), "year", "month", "userid")


def monthly_active_users(play_days: DataFrame) -> DataFrame:
    """Distinct listeners per calendar month of play; months without plays are absent.

    ``play_days`` needs only ``userid`` and ``date``; repeated plays cannot change a
    distinct count, so raw plays of known tracks serve as well as daily plays.
    """
    months = _listener_months(play_days)
    return months.groupBy("year", "month").agg(F.countDistinct("userid").alias("monthlyactiveusers"))


def monthly_revenue(fact_subscription: DataFrame, by_plan: bool = False) -> DataFrame:
    """Sum of plan fees per calendar month of the payment (and per plan with ``by_plan``).

    NULL fees are skipped; a group whose fees are all NULL totals NULL.
    """
    keys = [*_ym("startdate")] + ([F.col("subscriptionplanid")] if by_plan else [])
    return fact_subscription.groupBy(*keys).agg(
        F.sum("monthlyfee").cast("decimal(20,2)").alias("totalrevenue")
    )


def top_tracks(daily: DataFrame, tracks: DataFrame, lo="2023-01-01", hi="2023-12-31", k: int = 10) -> DataFrame:
    """The k most-played tracks with a play date in [lo, hi], ties to the smaller trackid.

    ``daily`` may be single plays or sums of them.  They are summed per track before any
    join, so a track with a large share of all plays is combined map-side.
    """
    totals = (
        daily.where(F.col("date").between(as_date(lo), as_date(hi)))
        .groupBy("trackid")
        .agg(F.sum(F.coalesce("playcount", F.lit(0))).cast("long").alias("totalplays"))
        .join(tracks.select("trackid"), "trackid", "left_semi")
    )
    top = totals.orderBy(F.desc("totalplays"), F.asc("trackid")).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("totalplays"), F.asc("trackid"))).cast("int")
    )
    return ranked.join(tracks.select("trackid", "title"), "trackid", "left").select(
        "rank", "trackid", "title", "totalplays"
    )


def revenue_by_artist(
    fact_subscription: DataFrame, fact_play: DataFrame, tracks: DataFrame, artists: DataFrame
) -> DataFrame:
    """Fees credited to artists through the plays made under each subscription version.

    Every (subscription, play row) pair with the same userid and non-null startdate
    credits the subscription's fee to the play's track artist, so a fee counts once per
    matching play row; this mirrors the report's definition and is not real revenue.
    Instead of forming the pairs, both facts are first reduced per (userid, startdate):
    fees are summed, play rows counted per artist, and the product is summed.
    """
    fees = (
        fact_subscription.where(F.col("startdate").isNotNull())
        .groupBy("userid", "startdate")
        .agg(F.sum("monthlyfee").alias("fees"))
    )
    artist_of = tracks.select("trackid", "artistid").join(artists.select("artistid"), "artistid", "left_semi")
    played = fact_play.where(F.col("startdate").isNotNull()).select("userid", "startdate", "trackid")
    played = spread(played, "trackid").join(artist_of, "trackid")
    rows = (
        spread(played.select("userid", "startdate", "artistid"), "userid", "startdate")
        .groupBy("userid", "startdate", "artistid")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    credited = (
        rows.join(fees, ["userid", "startdate"])
        .groupBy("artistid")
        .agg(F.sum(F.col("fees") * F.col("n")).cast("decimal(20,2)").alias("totalrevenue"))
    )
    return (
        credited.join(artists.select("artistid", "name"), "artistid")
        .select("artistid", "name", "totalrevenue")
        .orderBy(F.desc_nulls_first("totalrevenue"), F.asc("artistid"))
    )


def user_engagement(daily: DataFrame) -> DataFrame:
    """Distinct listeners and total listening seconds per calendar month, in date order."""
    return (
        _listener_months(daily, "listeningtime")
        .groupBy("year", "month")
        .agg(
            F.countDistinct("userid").alias("activeusers"),
            F.sum("listeningtime").cast("long").alias("totallisteningtime"),
        )
        .orderBy("year", "month")
    )


def plan_performance(fact_subscription: DataFrame, plans: DataFrame) -> DataFrame:
    """Distinct subscribers and fee total per known plan, highest revenue first."""
    per_plan = (
        fact_subscription.where(F.col("subscriptionplanid").isNotNull())
        .groupBy("subscriptionplanid")
        .agg(
            F.countDistinct("userid").alias("subscribercount"),
            F.sum("monthlyfee").cast("decimal(20,2)").alias("totalrevenue"),
        )
    )
    return (
        per_plan.join(plans, "subscriptionplanid")
        .select("subscriptionplanid", "name", "subscribercount", "totalrevenue")
        .orderBy(F.desc_nulls_first("totalrevenue"), F.asc("subscriptionplanid"))
    )


def user_growth(dim_user: DataFrame) -> DataFrame:
    """Users per calendar month of the latest payment recorded in the user dimension.

    Not cumulative: a renewing user moves to the month of the renewal.
    """
    return (
        dim_user.where(F.col("startdate").isNotNull())
        .groupBy(*_ym("startdate"))
        .agg(F.countDistinct("userid").alias("newusers"))
        .orderBy("year", "month")
    )


def user_growth_first_payment(listeners: DataFrame, payments: DataFrame) -> DataFrame:
    """New paying listeners per calendar month of their first dated payment."""
    first = first_payment_date(payments).join(listeners.select("userid"), "userid", "left_semi")
    return first.groupBy(*_ym("firstdate")).agg(F.count(F.lit(1)).alias("newusers")).orderBy("year", "month")


def artist_popularity_trend(daily: DataFrame, tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """Plays per artist name and month; namesakes merge, names compare as exact strings.

    Plays are summed per (track, month) before the track and artist joins.
    """
    per_track = daily.groupBy("trackid", *_ym()).agg(F.sum(F.coalesce("playcount", F.lit(0))).alias("plays"))
    named = (
        per_track.join(tracks.select("trackid", "artistid"), "trackid")
        .join(artists.select("artistid", "name"), "artistid")
    )
    return (
        named.groupBy("name", "year", "month")
        .agg(F.sum("plays").cast("long").alias("totalplays"))
        .orderBy(F.asc_nulls_last("name"), "year", "month")
    )


def listener_cohort_retention(listeners: DataFrame, payments: DataFrame, plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """Share of each first-payment month's listeners who play a known track in each later month.

    Plays are reduced to distinct (listener, month) before the cohorts are joined, so
    neither a busy listener nor a hot track weighs on one task.
    """
    first = first_payment_date(payments).join(listeners.select("userid"), "userid", "left_semi")
    cohorts = first.select("userid", F.trunc("firstdate", "month").alias("cohort"))
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    months = plays.select("userid", "trackid", F.trunc("date", "month").alias("active")).distinct()
    active = of_known_tracks(months, tracks).select("userid", "active").distinct()
    kept = active.join(cohorts, "userid").where("active > cohort").groupBy("cohort", "active").agg(F.count(F.lit(1)).alias("retained"))
    return kept.join(sizes, "cohort").select(
        F.year("cohort").alias("cohort_year"), F.month("cohort").alias("cohort_month"), F.year("active").alias("year"),
        F.month("active").alias("month"), "cohort_size", "retained", (F.col("retained") / F.col("cohort_size")).alias("retention"),
    )


def plan_switches(payments: DataFrame, listeners: DataFrame, plans: DataFrame) -> DataFrame:
    """Listeners per month whose latest payment moved them from one plan to another.

    Payments are reduced to one plan per listener and month first, so each listener's
    window is bounded by the calendar.
    """
    known = (
        dated_payments(payments)
        .join(plans.select("subscription_plan_id"), "subscription_plan_id", "left_semi")
        .groupBy(F.col("user_id").alias("userid"), F.trunc("date", "month").alias("month"))
        .agg(F.max_by("subscription_plan_id", F.struct("date", "payment_id")).alias("to_plan_id"))
        .join(listeners.select("userid"), "userid", "left_semi")
    )
    before = F.lag("to_plan_id").over(Window.partitionBy("userid").orderBy("month"))
    moved = known.withColumn("from_plan_id", before).where("from_plan_id != to_plan_id")
    by = [F.year("month").alias("year"), F.month("month").alias("month"), "from_plan_id", "to_plan_id"]
    return moved.groupBy(*by).agg(F.count(F.lit(1)).alias("listeners"))


# ---------------------------------------------------------------------------------------
# The same results stated in SQL for DuckDB, over the source tables registered as views
# under their names; the tests compare each Spark result with its statement.

MONTHLY_ACTIVE_USERS_SQL = """
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       COUNT(DISTINCT userid) AS monthlyactiveusers
FROM plays WHERE trackid IN (SELECT trackid FROM tracks)
GROUP BY 1, 2
"""

MONTHLY_REVENUE_SQL = f"""
WITH fs AS ({FACT_SUBSCRIPTION_SQL})
SELECT CAST(year(startdate) AS INTEGER) AS year, CAST(month(startdate) AS INTEGER) AS month,
       CAST(SUM(monthlyfee) AS DECIMAL(20,2)) AS totalrevenue
FROM fs GROUP BY 1, 2
"""

MONTHLY_REVENUE_BY_PLAN_SQL = f"""
WITH fs AS ({FACT_SUBSCRIPTION_SQL})
SELECT CAST(year(startdate) AS INTEGER) AS year, CAST(month(startdate) AS INTEGER) AS month,
       subscriptionplanid, CAST(SUM(monthlyfee) AS DECIMAL(20,2)) AS totalrevenue
FROM fs GROUP BY 1, 2, 3
"""

TOP_TRACKS_SQL = f"""
WITH daily AS ({DAILY_PLAYS_SQL}),
totals AS (
  SELECT trackid, CAST(SUM(playcount) AS BIGINT) AS totalplays FROM daily
  WHERE date BETWEEN DATE '2023-01-01' AND DATE '2023-12-31' GROUP BY trackid)
SELECT CAST(row_number() OVER (ORDER BY t.totalplays DESC, t.trackid) AS INTEGER) AS rank,
       t.trackid, k.title, t.totalplays
FROM totals t LEFT JOIN tracks k ON k.trackid = t.trackid
ORDER BY t.totalplays DESC, t.trackid LIMIT 10
"""

REVENUE_BY_ARTIST_SQL = f"""
WITH fs AS ({FACT_SUBSCRIPTION_SQL}), fp AS ({FACT_PLAY_SQL})
SELECT a.artistid, a.name, CAST(SUM(fs.monthlyfee) AS DECIMAL(20,2)) AS totalrevenue
FROM fs
JOIN fp ON fp.userid = fs.userid AND fp.startdate = fs.startdate
JOIN tracks t ON t.trackid = fp.trackid
JOIN artists a ON a.artistid = t.artistid
GROUP BY a.artistid, a.name
"""

USER_ENGAGEMENT_SQL = f"""
WITH daily AS ({DAILY_PLAYS_SQL})
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       COUNT(DISTINCT userid) AS activeusers, CAST(SUM(listeningtime) AS BIGINT) AS totallisteningtime
FROM daily GROUP BY 1, 2
"""

PLAN_PERFORMANCE_SQL = f"""
WITH fs AS ({FACT_SUBSCRIPTION_SQL})
SELECT sp.subscription_plan_id AS subscriptionplanid, sp.name,
       COUNT(DISTINCT fs.userid) AS subscribercount, CAST(SUM(fs.monthlyfee) AS DECIMAL(20,2)) AS totalrevenue
FROM fs JOIN subscription_plans sp ON sp.subscription_plan_id = fs.subscriptionplanid
GROUP BY 1, 2
"""

USER_GROWTH_SQL = f"""
WITH du AS ({DIM_USER_SQL})
SELECT CAST(year(startdate) AS INTEGER) AS year, CAST(month(startdate) AS INTEGER) AS month,
       COUNT(DISTINCT userid) AS newusers
FROM du WHERE startdate IS NOT NULL GROUP BY 1, 2
"""

USER_GROWTH_FIRST_PAYMENT_SQL = """
WITH first AS (
  SELECT p.user_id, min(p.date) AS firstdate FROM payments p
  WHERE p.date IS NOT NULL AND p.user_id IN (SELECT userid FROM listeners) GROUP BY p.user_id)
SELECT CAST(year(firstdate) AS INTEGER) AS year, CAST(month(firstdate) AS INTEGER) AS month,
       COUNT(*) AS newusers
FROM first GROUP BY 1, 2
"""

ARTIST_POPULARITY_TREND_SQL = f"""
WITH daily AS ({DAILY_PLAYS_SQL})
SELECT a.name, CAST(year(d.date) AS INTEGER) AS year, CAST(month(d.date) AS INTEGER) AS month,
       CAST(SUM(d.playcount) AS BIGINT) AS totalplays
FROM daily d JOIN tracks t ON t.trackid = d.trackid JOIN artists a ON a.artistid = t.artistid
GROUP BY 1, 2, 3
"""

LISTENER_COHORT_RETENTION_SQL = """
WITH c AS (SELECT user_id AS userid, date_trunc('month', min(date)) AS cohort FROM payments
           WHERE date IS NOT NULL AND user_id IN (SELECT userid FROM listeners) GROUP BY user_id),
a AS (SELECT DISTINCT userid, date_trunc('month', date) AS active FROM plays WHERE trackid IN (SELECT trackid FROM tracks)),
s AS (SELECT cohort, COUNT(*) AS cohort_size FROM c GROUP BY cohort)
SELECT CAST(year(cohort) AS INTEGER) AS cohort_year, CAST(month(cohort) AS INTEGER) AS cohort_month,
       CAST(year(active) AS INTEGER) AS year, CAST(month(active) AS INTEGER) AS month,
       cohort_size, COUNT(*) AS retained, COUNT(*) / cohort_size AS retention
FROM c JOIN a USING (userid) JOIN s USING (cohort) WHERE active > cohort GROUP BY cohort, active, cohort_size
"""

PLAN_SWITCHES_SQL = """
WITH m AS (
  SELECT user_id, date_trunc('month', date) AS month, arg_max(subscription_plan_id, (date, payment_id)) AS plan
  FROM payments WHERE date IS NOT NULL AND user_id IN (SELECT userid FROM listeners)
    AND subscription_plan_id IN (SELECT subscription_plan_id FROM subscription_plans) GROUP BY ALL),
l AS (SELECT *, lag(plan) OVER (PARTITION BY user_id ORDER BY month) AS before FROM m)
SELECT CAST(year(month) AS INTEGER) AS year, CAST(month(month) AS INTEGER) AS month,
       before AS from_plan_id, plan AS to_plan_id, COUNT(*) AS listeners
FROM l WHERE before <> plan GROUP BY ALL
"""
