"""Money reports that must add up to the cent: artists' royalties and earned revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.money import cents, coverage_days
from encore.operators.dimensions import as_date, plan_prices
from encore.operators.facts import DAILY_PLAYS_SQL
from encore.operators.ranking import ranked
from encore.operators.reports import MONTHLY_REVENUE_SQL

MONTH = ["year", "month"]


def artist_royalties(monthly_revenue: DataFrame, daily: DataFrame, tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """Split each month's revenue among artists in proportion to their plays.

    Shares are rounded down to the cent.  The cents left over, fewer than there are artists,
    go one each to the largest fractions cut off, ties to the smaller artistid, so a month's
    royalties sum exactly to its revenue.  Artists without plays take no share, and months
    without revenue or plays are left out.  Plays are summed per track and month before the
    artist is looked up, so a track with many plays is one row by then.
    """
    per_track = daily.groupBy(F.year("date").alias("year"), F.month("date").alias("month"), "trackid").agg(F.sum("playcount").alias("plays"))
    owned = tracks.select("trackid", "artistid").join(artists.select("artistid").distinct(), "artistid", "left_semi")
    shares = per_track.join(owned, "trackid").groupBy(*MONTH, "artistid").agg(F.sum("plays").alias("totalplays")).where("totalplays > 0")
    pools = monthly_revenue.where("totalrevenue > 0").select(*MONTH, (F.col("totalrevenue") * 100).cast("decimal(20,0)").alias("pool"))
    pools = pools.join(shares.groupBy(*MONTH).agg(F.sum("totalplays").cast("decimal(18,0)").alias("allplays")), MONTH)
    # Cents times plays can exceed 64 bits; decimals of 38 digits hold them exactly.
    due = shares.join(pools, MONTH).withColumn("due", F.col("pool") * F.col("totalplays").cast("decimal(18,0)"))
    due = due.withColumn("cut", F.expr("due % allplays")).withColumn("whole", F.expr("(due - due % allplays) div allplays"))
    left = due.groupBy(*MONTH).agg((F.max("pool") - F.sum("whole")).alias("left"))
    placed = ranked(due.select(*MONTH, "artistid", "totalplays", "cut", "whole"), MONTH, [F.desc("cut"), F.asc("artistid")], "place")
    paid = F.col("whole") + F.when(F.col("place") <= F.col("left"), 1).otherwise(0)
    royalty = (paid.cast("decimal(20,0)") / 100).cast("decimal(20,2)").alias("royalty")
    return placed.join(left, MONTH).select(*MONTH, "artistid", "totalplays", royalty)


def recognized_revenue(payments: DataFrame, plans: DataFrame, through="2024-12-31") -> DataFrame:
    """Money billed, earned and still owed as service, per month up to ``through``.

    A payment is earned evenly over the days that it pays for, from its date on, and what is
    earned by the end of a day is rounded down to the cent; without such days it is earned
    at once.  Equal payments of one day are counted together, and each such group adds one
    row per month that it spans, found in closed form rather than day by day.
    """
    end = as_date(through)
    prices = plan_prices(plans)
    paid = payments.where(F.col("amount").isNotNull() & (F.col("date") <= end))
    paid = paid.join(prices, paid["subscription_plan_id"] == prices["plan_id"], "left")
    days = F.greatest(F.coalesce(coverage_days(F.col("amount"), F.col("plan_price")), F.lit(1)), F.lit(1))
    equal = paid.groupBy("date", cents(F.col("amount")).alias("cents"), days.alias("days")).agg(F.count(F.lit(1)).alias("n"))

    reach = F.least(F.datediff(end, "date").cast("long"), F.col("days") - 1).cast("int")
    spanned = F.sequence(F.trunc("date", "month"), F.trunc(F.date_add("date", reach), "month"), F.expr("interval 1 month"))
    by_month = equal.withColumn("first", F.explode(spanned))

    def earned_by(day):
        """Cents of one payment earned by the end of a day."""
        passed = F.least(F.greatest(F.datediff(day, "date") + 1, F.lit(0)).cast("long"), F.col("days"))
        whole = F.col("cents") * passed
        return ((whole - F.pmod(whole, "days")) / F.col("days")).cast("decimal(20,0)")

    earned = earned_by(F.least(F.last_day("first"), end)) - earned_by(F.date_sub("first", 1))
    billed = F.when(F.col("first") == F.trunc("date", "month"), F.col("cents")).otherwise(0)
    sums = by_month.groupBy("first").agg(F.sum(billed * F.col("n")).alias("billed"), F.sum(earned * F.col("n")).alias("earned"))

    months = equal.agg(F.min("date").alias("least")).where("least is not null")
    months = months.select(F.explode(F.sequence(F.trunc("least", "month"), F.trunc(end, "month"), F.expr("interval 1 month"))).alias("first"))
    so_far = Window.orderBy("first")  # one row per month
    sums = months.join(sums, "first", "left").fillna(0, ["billed", "earned"])
    sums = sums.withColumn("deferred", F.sum(F.col("billed") - F.col("earned")).over(so_far))
    money = [(F.col(c).cast("decimal(20,0)") / 100).cast("decimal(20,2)").alias(c) for c in ("billed", "earned", "deferred")]
    return sums.select(F.year("first").alias("year"), F.month("first").alias("month"), *money)


# ---------------------------------------------------------------------------------------
# The same results stated in SQL for DuckDB, over the source tables registered as views
# under their names; the tests compare each Spark result with its statement.

ARTIST_ROYALTIES_SQL = f"""
WITH revenue AS ({MONTHLY_REVENUE_SQL}), daily AS ({DAILY_PLAYS_SQL}),
shares AS (
  SELECT year(d.date) AS year, month(d.date) AS month, t.artistid, SUM(d.playcount) AS totalplays
  FROM daily d JOIN tracks t USING (trackid) WHERE t.artistid IN (SELECT artistid FROM artists)
  GROUP BY ALL HAVING SUM(d.playcount) > 0),
due AS (
  SELECT s.*, CAST(r.totalrevenue * 100 AS HUGEINT) AS pool,
         CAST(SUM(totalplays) OVER (PARTITION BY year, month) AS HUGEINT) AS allplays
  FROM shares s JOIN revenue r USING (year, month) WHERE r.totalrevenue > 0),
cut AS (
  SELECT *, pool * totalplays::HUGEINT // allplays AS whole,
         row_number() OVER (PARTITION BY year, month ORDER BY pool * totalplays::HUGEINT % allplays DESC, artistid) AS place
  FROM due)
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, artistid, CAST(totalplays AS BIGINT) AS totalplays,
       CAST((whole + CASE WHEN place <= pool - SUM(whole) OVER (PARTITION BY year, month) THEN 1 ELSE 0 END)
            AS DECIMAL(20,0)) * CAST(0.01 AS DECIMAL(3,2)) AS royalty
FROM cut
"""

RECOGNIZED_REVENUE_SQL = """
WITH paid AS (
  SELECT p.date, CAST(p.amount * 100 AS BIGINT) AS cents,
         greatest(coalesce(CAST(p.amount * 100 AS BIGINT) * 30 // NULLIF(CAST(sp.price * 100 AS BIGINT), 0), 1), 1) AS days
  FROM payments p LEFT JOIN subscription_plans sp USING (subscription_plan_id)
  WHERE p.amount IS NOT NULL AND p.date <= DATE '2024-12-31'),
months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', (SELECT min(date) FROM paid)), TIMESTAMP '2024-12-31', INTERVAL 1 MONTH)) AS DATE) AS first),
total AS (
  SELECT m.first, SUM(CASE WHEN p.date <= last_day(m.first) THEN cents ELSE 0 END) AS billed,
         SUM(cents * least(greatest(last_day(m.first) - p.date + 1, 0), days) // days) AS earned
  FROM months m CROSS JOIN paid p GROUP BY m.first)
SELECT CAST(year(first) AS INTEGER) AS year, CAST(month(first) AS INTEGER) AS month,
       CAST((billed - coalesce(lag(billed) OVER (ORDER BY first), 0)) / 100 AS DECIMAL(20,2)) AS billed,
       CAST((earned - coalesce(lag(earned) OVER (ORDER BY first), 0)) / 100 AS DECIMAL(20,2)) AS earned,
       CAST((billed - earned) / 100 AS DECIMAL(20,2)) AS deferred
FROM total
"""
