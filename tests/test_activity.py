"""Active listeners, yearly reviews and survival equal their SQL statements and plain loops."""

import datetime as dt

import pytest

from encore.operators import activity, survival
from encore.plans import activity as plans
from encore.plans.star import Star
from tests.conftest import assert_same
from tests.tables import make_folder

CASES = [
    ("active_listeners_any_period", plans.active_listeners_any_period, activity.ROLLING_LISTENERS_SQL),
    ("listener_year_review", plans.listener_year_review, activity.YEAR_REVIEW_SQL),
    ("subscriber_survival", plans.subscriber_survival, survival.SUBSCRIBER_SURVIVAL_SQL),
]


@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_matches_reference_sql(spark, request, folder, name, build, sql):
    path = request.getfixturevalue(folder)
    assert_same(build(spark, path), path, sql)


def test_stored_summary_answers_any_period(spark, sf, tmp_path):
    root = str(tmp_path / "returns")
    plans.active_listeners_any_period(spark, sf, root)
    plays = Star(spark, sf).known_track_plays.select("userid", "date").distinct().toPandas()
    for first, last in [("2023-03-05", "2023-03-05"), ("2022-12-20", "2023-01-09"), ("2023-02-01", "2024-08-31"), ("1990-01-01", "2090-01-01"), ("1990-01-01", "1990-02-01")]:
        days = plays["date"].between(dt.date.fromisoformat(first), dt.date.fromisoformat(last))
        assert plans.listeners_between(spark, root, first, last).first().listeners == plays[days]["userid"].nunique()


def test_stays_end_at_the_first_gap_and_open_ones_are_censored(spark):
    def day(n):
        return dt.date(2024, 12, 1) + dt.timedelta(n)

    given = [
        (1, 1, 0, 4, 7), (2, 1, 5, 9, 8), (3, 1, 12, 14, 7),  # touching periods, then a gap after 10 days
        (5, 2, 2, 20, 8), (4, 2, 2, 11, 7), (6, 2, 9, 10, 8),  # the smaller payment names the plan; 19 days
        (7, 3, 26, 90, 7),  # still covered after 5 days
        (8, 4, 21, 30, 7),  # covered up to the day before the last: lapses after 10 days
        (9, 5, 21, 31, 7),  # covered on the last day itself: open after 10 days
        (10, 6, 40, 50, 7), (11, 7, 3, 2, 7), (12, 9, 3, 9, 7),  # later, without cover, unknown listener
    ]
    coverage = spark.createDataFrame([(p, u, day(a), day(b), plan) for p, u, a, b, plan in given], "payment_id long, user_id long, date date, enddate date, subscription_plan_id long")
    stays = survival.first_stays(coverage, spark.range(1, 9).withColumnRenamed("id", "userid"), "2025-01-01")
    assert sorted(map(tuple, stays.collect())) == [(1, 7, 10, True), (2, 7, 19, True), (3, 7, 5, False), (4, 7, 10, True), (5, 7, 10, False)]
    rows = survival.survival(stays).orderBy("days").collect()
    assert [tuple(r) for r in rows] == [(7, 10, 4, 2, 0.5), (7, 19, 1, 1, 0.0)]


def test_empty_tables(spark, scratch):
    folder = make_folder({}, scratch)
    assert all(build(spark, folder).collect() == [] for _, build, _ in CASES)
