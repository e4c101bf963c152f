"""Royalties and earned revenue equal their SQL statements, a loop over days, and add up."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest

from encore.operators import accounting
from encore.plans import accounting as plans
from encore.plans import reporting
from tests.conftest import assert_same
from tests.tables import make_folder

CASES = [
    ("allocate_artist_royalties", plans.allocate_artist_royalties, accounting.ARTIST_ROYALTIES_SQL),
    ("recognize_revenue", plans.recognize_revenue, accounting.RECOGNIZED_REVENUE_SQL),
]


@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_matches_reference_sql(spark, request, folder, name, build, sql):
    path = request.getfixturevalue(folder)
    assert_same(build(spark, path), path, sql)


def test_royalties_of_a_month_sum_to_its_revenue(spark, sf):
    paid = defaultdict(Decimal)
    for r in plans.allocate_artist_royalties(spark, sf).collect():
        paid[r.year, r.month] += r.royalty
    revenue = {(r.year, r.month): r.totalrevenue for r in reporting.monthly_revenue(spark, sf).collect()}
    assert paid and all(revenue[m] == total for m, total in paid.items())


def test_left_over_cents_go_to_the_largest_fractions(spark):
    revenue = spark.createDataFrame([(2024, 5, Decimal("0.05")), (2024, 6, Decimal("9.00"))], "year int, month int, totalrevenue decimal(20,2)")
    daily = [(1, 10, 2), (2, 20, 2), (3, 30, 1), (3, 31, 1), (4, 40, 0), (5, 50, 7)]
    daily = spark.createDataFrame([(u, t, dt.date(2024, 5, 3), n) for u, t, n in daily], "userid long, trackid long, date date, playcount long")
    tracks = spark.createDataFrame([(10, 1), (20, 2), (30, 3), (31, 3), (40, 4), (50, 9)], "trackid long, artistid long")
    artists = spark.createDataFrame([(i,) for i in range(1, 6)], "artistid long")
    rows = accounting.artist_royalties(revenue, daily, tracks, artists).orderBy("artistid").collect()
    assert [(r.artistid, r.totalplays, str(r.royalty)) for r in rows] == [(1, 2, "0.02"), (2, 2, "0.02"), (3, 2, "0.01")]


def test_revenue_is_earned_day_by_day(spark, scratch):
    day = dt.date(2024, 1, 31)
    plan = [{"subscription_plan_id": 1, "name": "a", "price": Decimal("9.99")}, {"subscription_plan_id": 2, "name": "free", "price": Decimal("0.00")}]
    given = [(day, "29.97", 1), (day, "29.97", 1), (day, "10.00", 2), (dt.date(2024, 2, 29), "0.33", 1), (dt.date(2024, 2, 29), "0.34", 1),
             (dt.date(2024, 6, 30), "99999999.99", 1), (dt.date(2025, 1, 1), "5.00", 1), (None, "5.00", 1), (day, None, 1), (day, "-3.00", 1), (day, "7.00", 8)]
    payments = [{"payment_id": i, "date": d, "amount": a and Decimal(a), "subscription_plan_id": p} for i, (d, a, p) in enumerate(given)]
    folder = make_folder({"payments": payments, "subscription_plans": plan}, scratch)
    billed, earned = defaultdict(int), defaultdict(int)
    for d, a, p in given:
        if d is None or a is None or d > dt.date(2024, 12, 31):
            continue
        cents = int(Decimal(a) * 100)
        days = max(cents * 30 // 999, 1) if p == 1 else 1
        billed[d.year, d.month] += cents
        n = 0
        while n < days and d + dt.timedelta(n) <= dt.date(2024, 12, 31):
            now = d + dt.timedelta(n)
            earned[now.year, now.month] += cents * (n + 1) // days - cents * n // days
            n += 1
    owed, expected = 0, []
    for month in range(1, 13):
        owed += billed[2024, month] - earned[2024, month]
        expected.append((2024, month, *(Decimal(x).scaleb(-2) for x in (billed[2024, month], earned[2024, month], owed))))
    assert [tuple(r) for r in plans.recognize_revenue(spark, folder).orderBy("year", "month").collect()] == expected


def test_no_payments_and_no_plays(spark, scratch):
    folder = make_folder({}, scratch)
    assert plans.recognize_revenue(spark, folder).collect() == plans.allocate_artist_royalties(spark, folder).collect() == []
