"""Properties that hold whatever the data: partition independence and report totals."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from encore.operators import reports
from encore.plans import reporting
from encore.plans.star import Star
from encore.sources.tables import SourceTables
from tests.conftest import rows_of_spark
from tests.tables import make_folder


def test_results_do_not_depend_on_partitioning(spark, sf):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = rows_of_spark(reporting.user_engagement(spark, sf)), rows_of_spark(reporting.revenue_by_artist(spark, sf))
        spark.conf.set("spark.sql.shuffle.partitions", "23")
        many = rows_of_spark(reporting.user_engagement(spark, sf)), rows_of_spark(reporting.revenue_by_artist(spark, sf))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many


def test_monthly_and_plan_revenue_agree_when_every_payment_has_a_plan(spark, sf):
    src = SourceTables(spark, sf)
    plans = src["subscription_plans"].select("subscription_plan_id")
    known = src["payments"].join(plans, "subscription_plan_id", "left_semi")
    star = Star(spark, None, sources=SourceTables(spark, sf, {"payments": known}))
    monthly = reports.monthly_revenue(star.priced_subscriptions).agg(F.sum("totalrevenue")).first()[0]
    per_plan = reports.plan_performance(star.priced_subscriptions, star.dim_plan).agg(F.sum("totalrevenue")).first()[0]
    assert monthly == per_plan


def test_fee_counts_once_per_matching_play_row(spark):
    day = dt.date(2024, 1, 5)
    folder = make_folder({
        "listeners": [{"userid": 1}],
        "subscription_plans": [{"subscription_plan_id": 1, "name": "Ten", "price": Decimal("10.00")}],
        "payments": [{"payment_id": 1, "user_id": 1, "amount": Decimal("10.00"), "date": day, "subscription_plan_id": 1}],
        "artists": [{"artistid": 7, "name": "Solo"}],
        "tracks": [{"trackid": t, "artistid": 7, "duration": "00:03:00"} for t in (1, 2, 3)],
        "plays": [
            {"play_id": t, "userid": 1, "trackid": t, "date": day + dt.timedelta(days=t), "playcount": 1,
             "received_at": dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)}
            for t in (1, 2, 3)
        ],
    })
    rows = reporting.revenue_by_artist(spark, folder).collect()
    assert [(r["artistid"], r["totalrevenue"]) for r in rows] == [(7, Decimal("30.00"))]
