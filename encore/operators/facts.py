"""Fact builders: lifetime streaming, subscriptions, subscription terms and daily plays."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions import coverage_end, duration_seconds
from encore.operators.dimensions import (
    DEFAULT_AS_OF,
    DIM_TIME_SQL,
    DIM_USER_HISTORY_SQL,
    DURATION_SECONDS_SQL,
    as_date,
    dated_payments,
    plan_prices,
)
from encore.operators.spread import spread


def fact_streaming(tracks: DataFrame) -> DataFrame:
    """Lifetime listening seconds per track: the play counter times the track length.

    Both factors are widened to 64 bits first, so 999,999,999 plays of 23:59:59 fit.
    """
    secs = duration_seconds(F.col("duration"))
    return tracks.select(
        "trackid", "playcount", (F.col("playcount").cast("long") * secs).alias("listeningtime")
    )


def subscription_term(payments: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One calendar month of cover per dated payment; ``add_months`` clamps at month end.

    A term ending exactly on ``as_of`` is no longer running.
    """
    end = F.add_months("date", 1)
    return payments.where(F.col("date").isNotNull()).select(
        "payment_id", F.col("date").alias("startdate"), end.alias("enddate"),
        (end > as_date(as_of)).alias("iscurrent"),
    )


def fact_subscription(
    payments: DataFrame, listeners: DataFrame, plans: DataFrame, calendar: DataFrame | None, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """One row per dated payment of a known listener, priced at the plan's monthly fee.

    ``enddate`` and ``iscurrent`` are those of the user version of the payment day, i.e.
    the coverage bought by that day's payment with the greatest id.  Instead of joining the
    version table back, the day's last payment is found with a window over (user, day),
    on payments hash-partitioned by (user, day): a user who pays very often is spread over
    all of their payment days rather than landing in one task.
    """
    prices = plan_prices(plans)
    dated = spread(dated_payments(payments), "user_id", "date")
    priced = dated.join(prices, dated["subscription_plan_id"] == prices["plan_id"], "left")
    day = Window.partitionBy("user_id", "date")
    last = F.max_by(F.struct("amount", "plan_price"), F.col("payment_id")).over(day)
    versioned = priced.withColumn("last", last).withColumn(
        "enddate", coverage_end(F.col("date"), F.col("last.amount"), F.col("last.plan_price"))
    ).join(listeners.select(F.col("userid").alias("user_id")), "user_id", "left_semi")
    if calendar is None:
        dated = versioned.withColumn("dateid", F.lit(None).cast("int"))
    else:
        dated = versioned.join(calendar.select("dateid", "date"), "date", "left")
    return dated.select(
        "payment_id",
        F.col("user_id").alias("userid"),
        F.col("date").alias("startdate"),
        "enddate",
        F.coalesce(as_date(as_of) <= F.col("enddate"), F.lit(False)).alias("iscurrent"),
        "dateid",
        F.col("subscription_plan_id").alias("subscriptionplanid"),
        F.col("plan_price").alias("monthlyfee"),
    )


def of_known_tracks(plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """The plays whose track is in the track table (repeats included).

    A task keeps its share of the track ids in memory and lets the plays pass; a merge
    join would sort all its plays first.
    """
    return plays.join(tracks.select("trackid").hint("shuffle_hash"), "trackid", "left_semi")


def distinct_plays(plays: DataFrame) -> DataFrame:
    """One row per play_id, with the values of its first arrival.

    Copies of a play are promised to agree apart from ``received_at``; should a
    redelivery differ, the earliest delivery decides (exact copies share their arrival
    time and all values).  One ``min_by`` per column keeps every aggregation buffer
    fixed-width, so Spark runs a hash aggregate.  Few plays repeat, so they are dealt out
    by play_id before any aggregation, which spreads rows uniformly whatever the user or
    track skew and shuffles them without the arrival time beside every value.
    """
    cols = ["userid", "trackid", "date", "playcount"]
    dealt = spread(plays.select("play_id", *cols, "received_at"), "play_id")
    return dealt.groupBy("play_id").agg(*[F.min_by(c, "received_at").alias(c) for c in cols])


def daily_plays(plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """Distinct plays of known tracks summed per (userid, trackid, date), with seconds.

    NULL play counts count as 0.  The sum of a (user, track, day) is kept in one buffer,
    however many plays it has.  Plays dealt out by track are both summed and joined where
    they are.  Unknown tracks drop out at the join, which keeps a task's share of the tracks
    in memory and does not sort the plays.
    """
    first = distinct_plays(plays).select("userid", "trackid", "date", "playcount")
    per_day = spread(first, "trackid").groupBy("userid", "trackid", "date").agg(
        F.sum(F.coalesce(F.col("playcount"), F.lit(0)).cast("long")).alias("playcount")
    )
    secs = tracks.select("trackid", duration_seconds(F.col("duration")).alias("secs"))
    return per_day.join(secs.hint("shuffle_hash"), "trackid").select(
        "userid", "trackid", "date", "playcount",
        (F.col("playcount") * F.col("secs")).alias("listeningtime"),
    )


def fact_play(plays: DataFrame, tracks: DataFrame, history: DataFrame, calendar: DataFrame) -> DataFrame:
    """Plays per (userid, trackid, day) with listening seconds and the user version in force.

    The version is the user's latest payment day on or before the play date, expired or
    not; NULL for plays before a user's first payment and for unknown users.
    """
    return fact_play_from_daily(daily_plays(plays, tracks), history, calendar)


def with_version(daily: DataFrame, history: DataFrame) -> DataFrame:
    """Daily plays with ``startdate``, the user version in force on the play date.

    A version is in force until the user's next one starts, so a play day falls into one
    version at most.  A task keeps its share of the versions in memory and lets the plays
    pass; the plays of a very active listener may be split over several tasks.
    """
    following = F.lead("startdate").over(Window.partitionBy("userid").orderBy("startdate"))
    versions = history.where(F.col("startdate").isNotNull()).select(
        F.col("userid").alias("_userid"), "startdate", following.alias("_until")
    )
    in_force = (F.col("date") >= F.col("startdate")) & (F.col("_until").isNull() | (F.col("date") < F.col("_until")))
    joined = daily.join(versions.hint("shuffle_hash"), (F.col("userid") == F.col("_userid")) & in_force, "left")
    return joined.drop("_userid", "_until")


def fact_play_from_daily(daily: DataFrame, history: DataFrame, calendar: DataFrame) -> DataFrame:
    """fact_play from daily plays (userid, trackid, date, playcount, listeningtime)."""
    days = calendar.select("dateid", "date")
    return (
        with_version(daily, history)
        .join(days, "date", "left")
        .select("userid", "trackid", "dateid", "startdate", "playcount", "listeningtime")
    )


# ---------------------------------------------------------------------------------------
# The same results stated in SQL for DuckDB, over the source tables registered as views
# under their names; the tests compare each Spark result with its statement.

FACT_STREAMING_SQL = f"""
SELECT trackid, playcount, CAST(playcount AS BIGINT) * ({DURATION_SECONDS_SQL}) AS listeningtime FROM tracks
"""

SUBSCRIPTION_TERM_SQL = """
SELECT payment_id, date AS startdate, CAST(date + INTERVAL 1 MONTH AS DATE) AS enddate,
       CAST(date + INTERVAL 1 MONTH AS DATE) > DATE '2025-01-01' AS iscurrent
FROM payments WHERE date IS NOT NULL
"""

FACT_SUBSCRIPTION_SQL = f"""
WITH hist AS ({DIM_USER_HISTORY_SQL}), cal AS ({DIM_TIME_SQL})
SELECT p.payment_id, p.user_id AS userid, p.date AS startdate, h.enddate, h.iscurrent, cal.dateid,
       p.subscription_plan_id AS subscriptionplanid, sp.price AS monthlyfee
FROM payments p
JOIN hist h ON h.userid = p.user_id AND h.startdate = p.date
LEFT JOIN cal ON cal.date = p.date
LEFT JOIN subscription_plans sp ON sp.subscription_plan_id = p.subscription_plan_id
WHERE p.date IS NOT NULL
"""

DAILY_PLAYS_SQL = f"""
SELECT d.userid, d.trackid, d.date, SUM(coalesce(d.playcount, 0))::BIGINT AS playcount,
       SUM(coalesce(d.playcount, 0))::BIGINT * any_value(t.secs) AS listeningtime
FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY play_id ORDER BY received_at) AS rn
      FROM plays) WHERE rn = 1) d
JOIN (SELECT trackid, {DURATION_SECONDS_SQL} AS secs FROM tracks) t ON t.trackid = d.trackid
GROUP BY d.userid, d.trackid, d.date
"""

FACT_PLAY_SQL = f"""
WITH daily AS ({DAILY_PLAYS_SQL}), hist AS ({DIM_USER_HISTORY_SQL}), cal AS ({DIM_TIME_SQL})
SELECT d.userid, d.trackid, cal.dateid,
       (SELECT max(h.startdate) FROM hist h WHERE h.userid = d.userid AND h.startdate <= d.date) AS startdate,
       d.playcount, d.listeningtime
FROM daily d LEFT JOIN cal ON cal.date = d.date
"""
