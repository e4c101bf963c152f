"""How long new paying listeners stay covered without a gap (Kaplan-Meier estimate)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.operators.dimensions import DEFAULT_AS_OF, PAYMENT_COVERAGE_SQL, as_date


def first_stays(coverage: DataFrame, listeners: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every paying listener's first stay: userid, subscription_plan_id, days and whether it has ``lapsed``.

    ``coverage`` comes from ``payment_coverage``.  A stay starts on the first covered day,
    under the plan paid for that day, and lapses on the first day without cover.  One that
    is still covered on ``as_of`` has lasted until then.  Payments are first reduced to one
    row per listener and day, so the calendar bounds a listener's window.
    """
    covered = coverage.where((F.col("date") <= as_date(as_of)) & (F.col("enddate") >= F.col("date")))
    covered = covered.withColumnRenamed("user_id", "userid").join(listeners.select("userid"), "userid", "left_semi")
    by_day = covered.groupBy("userid", "date").agg(
        F.max("enddate").alias("enddate"), F.min_by("subscription_plan_id", "payment_id").alias("subscription_plan_id")
    )
    order = Window.partitionBy("userid").orderBy("date")
    uncovered = F.date_add(F.max("enddate").over(order.rowsBetween(Window.unboundedPreceding, 0)), 1)
    by_day = by_day.withColumn("uncovered", uncovered).withColumn("next", F.lead("date").over(order))
    gap = F.when(F.col("next").isNull() | (F.col("next") > F.col("uncovered")), F.col("uncovered"))
    stays = by_day.withColumn("gap", gap).groupBy("userid").agg(
        F.min("date").alias("start"), F.min_by("subscription_plan_id", "date").alias("subscription_plan_id"), F.min("gap").alias("gap")
    )
    days = F.datediff(F.least("gap", as_date(as_of)), "start")
    return stays.select("userid", "subscription_plan_id", days.alias("days"), (F.col("gap") <= as_date(as_of)).alias("lapsed"))


def survival(stays: DataFrame) -> DataFrame:
    """Per plan and length at which stays lapsed: those at risk, those lapsed, and the share that stays longer.

    Stays are counted per plan and length before any window, which then holds at most one
    row per length.
    """
    counts = stays.groupBy("subscription_plan_id", "days").agg(F.count(F.lit(1)).alias("n"), F.count_if("lapsed").alias("lapsed"))
    plan = Window.partitionBy("subscription_plan_id")
    at_risk = F.sum("n").over(plan.orderBy(F.desc("days")))
    lapses = counts.withColumn("at_risk", at_risk).where("lapsed > 0")
    left = F.product(1 - F.col("lapsed") / F.col("at_risk")).over(plan.orderBy("days"))
    return lapses.select("subscription_plan_id", "days", "at_risk", "lapsed", left.alias("survival"))


# The same result stated in SQL for DuckDB, day by day, over the source tables registered as
# views under their names; the tests compare the Spark result with it.

SUBSCRIBER_SURVIVAL_SQL = f"""
WITH p AS (SELECT * FROM ({PAYMENT_COVERAGE_SQL}) WHERE date <= DATE '2025-01-01' AND enddate >= date
           AND user_id IN (SELECT userid FROM listeners)),
f AS (SELECT user_id, min(date) AS start, arg_min(subscription_plan_id, (date, payment_id)) AS plan FROM p GROUP BY user_id),
d AS (SELECT DISTINCT user_id, CAST(unnest(generate_series(date, least(enddate, DATE '2025-01-01'), INTERVAL 1 DAY)) AS DATE) AS day FROM p),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY day) AS n FROM d),
s AS (SELECT plan, max(day) < DATE '2025-01-01' AS lapsed, date_diff('day', start, least(max(day) + 1, DATE '2025-01-01')) AS days
      FROM r JOIN f USING (user_id) WHERE date_diff('day', start, day) = n - 1 GROUP BY user_id, plan, start),
c AS (SELECT plan, days, SUM(COUNT(*)) OVER (PARTITION BY plan ORDER BY days DESC) AS at_risk, COUNT(*) FILTER (lapsed) AS lapsed
      FROM s GROUP BY plan, days)
SELECT plan AS subscription_plan_id, CAST(days AS INTEGER) AS days, CAST(at_risk AS BIGINT) AS at_risk, lapsed,
       list_reduce(list(1 - lapsed / at_risk) OVER (PARTITION BY plan ORDER BY days), lambda a, b: a * b) AS survival
FROM c WHERE lapsed > 0
"""
