"""Dimension builders of the star schema.

Every builder is a plain function from source DataFrames to a DataFrame in the shape
declared in ``encore.schemas.WAREHOUSE``.  ``as_of`` is an explicit day (a ``datetime.date``
or an ISO string) so results never depend on the clock.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions import coverage_end, duration_seconds, parse_duration
from encore.operators.spread import spread

DEFAULT_AS_OF = dt.date(2025, 1, 1)


def as_date(value) -> Column:
    """A date column from a ``datetime.date``, an ISO string, or a column."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def dated_payments(payments: DataFrame) -> DataFrame:
    """Payments that can start coverage: a known payer and a payment date."""
    return payments.where(F.col("user_id").isNotNull() & F.col("date").isNotNull())


def first_payment_date(payments: DataFrame) -> DataFrame:
    """Earliest payment date of every paying user id (ids absent from listeners are kept)."""
    return (
        dated_payments(payments)
        .groupBy(F.col("user_id").alias("userid"))
        .agg(F.min("date").alias("firstdate"))
    )


def latest_payment(payments: DataFrame) -> DataFrame:
    """The latest payment of every paying user as one whole row: greatest date, then greatest id.

    ``max_by`` is a partial (map-side) aggregate, so a user with a very large number of
    payments does not gather them in one task.
    """
    row = F.struct("payment_id", "date", "amount", "subscription_plan_id")
    latest = F.max_by(row, F.struct("date", "payment_id"))
    per_user = dated_payments(payments).groupBy(F.col("user_id").alias("userid")).agg(latest.alias("p"))
    return per_user.select("userid", "p.payment_id", "p.date", "p.amount", "p.subscription_plan_id")


def last_known_payment_terms(payments: DataFrame) -> DataFrame:
    """Per paying user the greatest date, and the last amount and plan that are not NULL.

    The payment with the greatest id that has a value decides it, so date, amount and
    plan may come from different payments, undated ones included.
    """
    def last(column: str) -> Column:
        return F.max_by(column, F.when(F.col(column).isNotNull(), F.col("payment_id"))).alias(column)

    per_user = payments.where(F.col("user_id").isNotNull()).groupBy(F.col("user_id").alias("userid"))
    return per_user.agg(F.max("date").alias("date"), last("amount"), last("subscription_plan_id"))


def plan_prices(plans: DataFrame) -> DataFrame:
    """Plan id and monthly price, renamed for joining to payments."""
    return plans.select(
        F.col("subscription_plan_id").alias("plan_id"), F.col("price").alias("plan_price")
    )


def payment_coverage(payments: DataFrame, plans: DataFrame) -> DataFrame:
    """Every payment with its plan price and the last day its paid-for coverage reaches.

    Each monthly price paid buys 30 days, computed exactly in cents.  The plan table is
    tiny, so Spark broadcasts it when its measured size is under the broadcast threshold.
    """
    joined = payments.join(
        plan_prices(plans), payments["subscription_plan_id"] == F.col("plan_id"), "left"
    )
    return joined.select(
        "payment_id", "user_id", "date", "amount", "subscription_plan_id",
        F.col("plan_price").alias("price"),
        coverage_end(F.col("date"), F.col("amount"), F.col("plan_price")).alias("enddate"),
    )


def _versions(listeners: DataFrame, coverage: DataFrame, as_of) -> DataFrame:
    """Listeners left-joined to (userid, startdate, enddate) rows, with the current flag."""
    users = listeners.select("userid", "username", "email")
    out = users.join(spread(coverage, "userid"), "userid", "left")
    return out.select(
        "userid", "username", "email", "startdate", "enddate",
        F.coalesce(as_date(as_of) <= F.col("enddate"), F.lit(False)).alias("iscurrent"),
    )


def dim_user(
    listeners: DataFrame, payments: DataFrame, plans: DataFrame, as_of=DEFAULT_AS_OF, pick: str = "latest"
) -> DataFrame:
    """One row per listener with the coverage bought by their latest dated payment.

    Listeners who never paid keep NULL dates and are not current.  No password is output.
    ``pick="latest"`` takes amount and plan from the latest payment, ``pick="last_known"``
    the last ones that are not NULL (see ``last_known_payment_terms``).
    """
    picks = {"latest": latest_payment, "last_known": last_known_payment_terms}
    if pick not in picks:
        raise ValueError(f"pick must be one of {', '.join(picks)}, not {pick!r}")
    latest = picks[pick](payments)
    prices = plan_prices(plans)
    cov = latest.join(prices, latest["subscription_plan_id"] == prices["plan_id"], "left").select(
        "userid",
        F.col("date").alias("startdate"),
        coverage_end(F.col("date"), F.col("amount"), F.col("plan_price")).alias("enddate"),
    )
    return _versions(listeners, cov, as_of)


def day_versions(payments: DataFrame, plans: DataFrame) -> DataFrame:
    """One (userid, startdate, enddate) per payer and payment day.

    The day's payment with the greatest id decides the coverage end; ids are unique, so
    the two ``max_by`` columns come from that one payment, and their fixed-width
    buffers let Spark use a hash aggregate.
    """
    days = (
        spread(dated_payments(payments), "user_id", "date")
        .groupBy(F.col("user_id").alias("userid"), F.col("date").alias("startdate"))
        .agg(
            F.max_by("amount", "payment_id").alias("amount"),
            F.max_by("subscription_plan_id", "payment_id").alias("plan"),
        )
    )
    prices = plan_prices(plans)
    return days.join(prices, days["plan"] == prices["plan_id"], "left").select(
        "userid", "startdate",
        coverage_end(F.col("startdate"), F.col("amount"), F.col("plan_price")).alias("enddate"),
    )


def dim_user_history(
    listeners: DataFrame, payments: DataFrame, plans: DataFrame, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """Versioned users: one row per listener and payment day, plus a NULL-dated row for
    listeners without a dated payment.  Several versions of one user may be current."""
    return _versions(listeners, day_versions(payments, plans), as_of)


def dim_artist(artists: DataFrame) -> DataFrame:
    """Artists as stored: id, name, genre."""
    return artists.select("artistid", "name", "genre")


def dim_album(albums: DataFrame) -> DataFrame:
    """Albums as stored: id, title, release date."""
    return albums.select("albumid", "title", "releasedate")


def dim_track(tracks: DataFrame) -> DataFrame:
    """Tracks with their duration text parsed; unparsable durations become NULL."""
    return tracks.select(
        "trackid", "title", "playcount",
        parse_duration(F.col("duration")).alias("duration"),
        duration_seconds(F.col("duration")).alias("duration_seconds"),
        "artistid",
    )


def calendar_bounds(tracks: DataFrame, payments: DataFrame, plays: DataFrame) -> DataFrame:
    """One row (lo, hi): least and greatest date among release, payment and play dates.

    Each input is reduced to one row by a partial aggregate before the three are combined.
    """
    parts = [
        tracks.agg(F.min("releasedate").alias("lo"), F.max("releasedate").alias("hi")),
        payments.agg(F.min("date").alias("lo"), F.max("date").alias("hi")),
        plays.agg(F.min("date").alias("lo"), F.max("date").alias("hi")),
    ]
    both = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return both.agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))


def dim_time(bounds: DataFrame, origin=None) -> DataFrame:
    """One row per day from lo to hi inclusive; ``dateid`` 1 is ``origin`` (default lo).

    A later load passes the first load's origin so ids stay stable; earlier days then get
    ids of 0 or less.  The row count is bounded by the date span, not by the data volume.
    """
    origin_col = F.col("lo") if origin is None else as_date(origin)
    days = bounds.where(F.col("lo") <= F.col("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("date"), origin_col.alias("origin")
    )
    return days.select(
        (F.datediff("date", "origin") + 1).cast("int").alias("dateid"),
        "date",
        F.month("date").alias("month"),
        F.quarter("date").alias("quarter"),
        F.year("date").alias("year"),
        F.dayofmonth("date").alias("day"),
    )


def dim_plan(plans: DataFrame) -> DataFrame:
    """The plan lookup of the plan reports: id and name."""
    return plans.select(F.col("subscription_plan_id").alias("subscriptionplanid"), "name")


# ---------------------------------------------------------------------------------------
# The same results stated in SQL for DuckDB, over the source tables registered as views
# under their names; the tests compare each Spark result with its statement.
# Each states what its builder returns, independently of how Spark computes it.

DURATION_SECONDS_SQL = """CASE WHEN regexp_full_match(duration,
        '(1900-01-01 )?([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
     THEN CAST(substr(right(duration, 8), 1, 2) AS BIGINT) * 3600
        + CAST(substr(right(duration, 8), 4, 2) AS BIGINT) * 60
        + CAST(substr(right(duration, 8), 7, 2) AS BIGINT) END"""

FIRST_PAYMENT_DATE_SQL = """
SELECT user_id AS userid, min(date) AS firstdate
FROM payments WHERE user_id IS NOT NULL AND date IS NOT NULL
GROUP BY user_id
"""

LATEST_PAYMENT_SQL = """
SELECT user_id AS userid, payment_id, date, amount, subscription_plan_id FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY date DESC, payment_id DESC) AS rn
  FROM payments WHERE user_id IS NOT NULL AND date IS NOT NULL) WHERE rn = 1
"""

PAYMENT_COVERAGE_SQL = """
SELECT p.payment_id, p.user_id, p.date, p.amount, p.subscription_plan_id, sp.price,
       p.date + CAST((CAST(p.amount * 100 AS BIGINT) * 30)
                     // NULLIF(CAST(sp.price * 100 AS BIGINT), 0) AS INTEGER) AS enddate
FROM payments p LEFT JOIN subscription_plans sp ON sp.subscription_plan_id = p.subscription_plan_id
"""

DIM_USER_SQL = """
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY date DESC, payment_id DESC) AS rn
    FROM payments WHERE user_id IS NOT NULL AND date IS NOT NULL) WHERE rn = 1),
cov AS (
  SELECT l.user_id AS userid, l.date AS startdate,
         l.date + CAST((CAST(l.amount * 100 AS BIGINT) * 30)
                       // NULLIF(CAST(sp.price * 100 AS BIGINT), 0) AS INTEGER) AS enddate
  FROM latest l LEFT JOIN subscription_plans sp ON sp.subscription_plan_id = l.subscription_plan_id)
SELECT u.userid, u.username, u.email, c.startdate, c.enddate,
       coalesce(DATE '2025-01-01' <= c.enddate, false) AS iscurrent
FROM listeners u LEFT JOIN cov c ON c.userid = u.userid
"""

DIM_USER_HISTORY_SQL = """
WITH last_of_day AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, date ORDER BY payment_id DESC) AS rn
    FROM payments WHERE user_id IS NOT NULL AND date IS NOT NULL) WHERE rn = 1),
cov AS (
  SELECT l.user_id AS userid, l.date AS startdate,
         l.date + CAST((CAST(l.amount * 100 AS BIGINT) * 30)
                       // NULLIF(CAST(sp.price * 100 AS BIGINT), 0) AS INTEGER) AS enddate
  FROM last_of_day l LEFT JOIN subscription_plans sp ON sp.subscription_plan_id = l.subscription_plan_id)
SELECT u.userid, u.username, u.email, c.startdate, c.enddate,
       coalesce(DATE '2025-01-01' <= c.enddate, false) AS iscurrent
FROM listeners u LEFT JOIN cov c ON c.userid = u.userid
"""

DIM_ARTIST_SQL = "SELECT artistid, name, genre FROM artists"

DIM_ALBUM_SQL = "SELECT albumid, title, releasedate FROM albums"

DIM_TRACK_SQL = f"""
SELECT trackid, title, playcount, to_seconds(secs) AS duration, secs AS duration_seconds, artistid
FROM (SELECT *, {DURATION_SECONDS_SQL} AS secs FROM tracks)
"""

CALENDAR_BOUNDS_SQL = """
SELECT min(d) AS lo, max(d) AS hi FROM (
  SELECT releasedate AS d FROM tracks UNION ALL SELECT date FROM payments UNION ALL SELECT date FROM plays)
"""

DIM_TIME_SQL = f"""
WITH b AS ({CALENDAR_BOUNDS_SQL})
SELECT CAST(d - b.lo + 1 AS INTEGER) AS dateid, d AS date,
       CAST(month(d) AS INTEGER) AS month, CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(year(d) AS INTEGER) AS year, CAST(day(d) AS INTEGER) AS day
FROM b, (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM b WHERE lo <= hi)
"""

DIM_PLAN_SQL = "SELECT subscription_plan_id AS subscriptionplanid, name FROM subscription_plans"

LAST_KNOWN_PAYMENT_TERMS_SQL = """
SELECT user_id AS userid, max(date) AS date,
       arg_max(amount, payment_id) FILTER (amount IS NOT NULL) AS amount,
       arg_max(subscription_plan_id, payment_id) FILTER (subscription_plan_id IS NOT NULL) AS subscription_plan_id
FROM payments WHERE user_id IS NOT NULL GROUP BY user_id
"""
