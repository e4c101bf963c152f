"""Renewal prediction ranks held-out renewals well and scores every open coverage once."""

import datetime as dt

from pyspark.sql import functions as F

from encore.operators import renewal
from encore.plans.renewal import predict_renewal
from encore.sources.tables import SourceTables


def test_held_out_auc(spark, sf):
    from encore.sources import store

    # a session that has used observe() before fitting, as the writing jobs do
    store.write_counted(spark.range(3), store.fresh_folder(spark, "observed"))
    src = SourceTables(spark, sf)
    ex = renewal.renewal_examples(src["payments"], src["subscription_plans"], src["listeners"], src["plays"])
    split = dt.date(2024, 1, 1)
    model = renewal.fit_renewal(ex.where(F.date_add("enddate", renewal.GRACE_DAYS) < F.lit(split)))
    held_out = renewal.score(model, ex.where(F.col("enddate") >= F.lit(split)))
    assert renewal.auc(held_out) > 0.7


def test_examples_match_a_direct_count(spark, odd):
    src = SourceTables(spark, odd)
    ex = renewal.renewal_examples(src["payments"], src["subscription_plans"], src["listeners"], src["plays"])
    rows = {r["payment_id"]: r for r in ex.collect()}
    pays = [r for r in src["payments"].collect() if r["user_id"] is not None and r["date"] is not None]
    last = max(r["date"] for r in src["payments"].collect() if r["date"] is not None)
    by_user = {}
    for p in pays:
        by_user.setdefault(p["user_id"], []).append(p["date"])
    plays_by_user = {}
    for p in src["plays"].select("userid", "date").collect():
        plays_by_user.setdefault(p["userid"], []).append(p["date"])
    for pid, r in list(rows.items())[:200]:
        dates = by_user[r["userid"]]
        assert r["prior_payments"] == sum(1 for d in dates if d < r["date"])
        later = [d for d in dates if d > r["date"]]
        renewed = bool(later) and min(later) <= r["enddate"] + dt.timedelta(days=renewal.GRACE_DAYS)
        closed = r["enddate"] + dt.timedelta(days=renewal.GRACE_DAYS) <= last
        assert r["label"] == (float(renewed) if closed else None)
        assert r["is_open"] == (not closed and not renewed)
        window = [d for d in plays_by_user.get(r["userid"], []) if r["date"] - dt.timedelta(days=renewal.RECENT_DAYS) < d <= r["date"]]
        assert r["recent_plays"] == len(window)


def test_features_use_nothing_after_the_prediction_day(spark, sf):
    src = SourceTables(spark, sf)
    day = F.lit(dt.date(2023, 6, 30))
    features = ["payment_id", *renewal.FEATURES]

    def known(payments, plays):
        ex = renewal.renewal_examples(payments, src["subscription_plans"], src["listeners"], plays)
        return sorted(map(tuple, ex.where(F.col("date") <= day).select(features).collect()))

    then = known(src["payments"].where(F.col("date") <= day), src["plays"].where(F.col("date") <= day))
    assert then == known(src["payments"], src["plays"])
    assert any(row[-1] > 0 for row in then)


def test_one_prediction_per_open_coverage(spark, sf):
    preds = predict_renewal(spark, sf)
    assert preds.count() == preds.select("userid").distinct().count() > 0
    lo, hi = preds.agg(F.min("renewal_probability"), F.max("renewal_probability")).first()
    assert 0.0 <= lo <= hi <= 1.0
    last = SourceTables(spark, sf)["payments"].agg(F.max("date")).first()[0]
    assert preds.where(F.date_add("enddate", renewal.GRACE_DAYS) <= F.lit(last)).isEmpty()
