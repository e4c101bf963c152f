"""Subscription periods: status on a day and merged coverage spans."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.operators.dimensions import DEFAULT_AS_OF, as_date

NO_SUBSCRIPTION = "No active subscription"
EXPIRED = "Subscription expired"
ACTIVE = "Subscription active"


def subscription_status(listeners: DataFrame, subscriptions: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every listener classified by the end dates of their subscription rows on ``as_of``.

    A NULL end date ranks first when the latest end is looked up, so any NULL end date
    (or no row at all) means no active subscription.  Otherwise the greatest end date
    decides: before ``as_of`` is expired, on or after it is active.  The per-user summary
    is a partial aggregate, so a user with very many rows is combined map-side.
    """
    per_user = subscriptions.groupBy(F.col("user_id").alias("userid")).agg(
        F.max("end_date").alias("last_end"),
        F.bool_or(F.col("end_date").isNull()).alias("open_end"),
    )
    joined = listeners.select("userid").join(per_user, "userid", "left")
    status = (
        F.when(F.col("last_end").isNull() | F.coalesce(F.col("open_end"), F.lit(False)), NO_SUBSCRIPTION)
        .when(F.col("last_end") < as_date(as_of), EXPIRED)
        .otherwise(ACTIVE)
    )
    return joined.select("userid", status.alias("status"))


def coverage_spans(subscriptions: DataFrame, listeners: DataFrame) -> DataFrame:
    """Merge each listener's overlapping or touching periods into continuous spans.

    Periods are the distinct (user, start, end) of known listeners with an end date not
    before the start.  They are first reduced to one row per listener and start day, the
    greatest end and the number of periods, so a listener's window is bounded by the
    calendar however many periods they have.  A day opens a new span when it lies more
    than one day after the greatest end seen before it.
    """
    days = (
        subscriptions.where(F.col("end_date").isNotNull() & (F.col("end_date") >= F.col("start_date")))
        .select(F.col("user_id").alias("userid"), "start_date", "end_date")
        .distinct()
        .groupBy("userid", "start_date")
        .agg(F.max("end_date").alias("end_date"), F.count(F.lit(1)).alias("n"))
        .join(listeners.select("userid"), "userid", "left_semi")
    )
    by_day = Window.partitionBy("userid").orderBy("start_date")
    reach = F.max("end_date").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(reach.isNull() | (F.datediff("start_date", reach) > 1), 1).otherwise(0)
    numbered = days.withColumn("opens", opens).withColumn("span", F.sum("opens").over(by_day))
    return numbered.groupBy("userid", "span").agg(
        F.min("start_date").alias("span_start"),
        F.max("end_date").alias("span_end"),
        F.sum("n").alias("periods"),
    ).select("userid", "span_start", "span_end", "periods")


# ---------------------------------------------------------------------------------------
# The same results stated in SQL for DuckDB, over the source tables registered as views
# under their names; the tests compare each Spark result with its statement.

SUBSCRIPTION_STATUS_SQL = """
SELECT l.userid,
  CASE WHEN s.userid IS NULL OR s.open_end THEN 'No active subscription'
       WHEN s.last_end < DATE '2025-01-01' THEN 'Subscription expired'
       ELSE 'Subscription active' END AS status
FROM listeners l LEFT JOIN (
  SELECT user_id AS userid, max(end_date) AS last_end, bool_or(end_date IS NULL) AS open_end
  FROM subscriptions GROUP BY user_id) s ON s.userid = l.userid
"""

SUBSCRIPTION_COVERAGE_SPANS_SQL = """
WITH p AS (
  SELECT DISTINCT user_id AS userid, start_date, end_date FROM subscriptions
  WHERE end_date IS NOT NULL AND end_date >= start_date AND user_id IN (SELECT userid FROM listeners)),
o AS (
  SELECT *, max(end_date) OVER (PARTITION BY userid ORDER BY start_date, end_date
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM p),
n AS (
  SELECT *, sum(CASE WHEN reach IS NULL OR start_date > reach + 1 THEN 1 ELSE 0 END)
            OVER (PARTITION BY userid ORDER BY start_date, end_date ROWS UNBOUNDED PRECEDING) AS span FROM o)
SELECT userid, min(start_date) AS span_start, max(end_date) AS span_end, COUNT(*) AS periods
FROM n GROUP BY userid, span
"""
