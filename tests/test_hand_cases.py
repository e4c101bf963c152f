"""Hand-computed cases for the edges the generated tables may not reach."""

import datetime as dt
from decimal import Decimal

from encore.operators import dimensions, facts
from encore.plans import reporting, star
from encore.plans.changes import apply_change_requests
from encore.sources import store
from tests.tables import make_folder

D = dt.date
PLANS = [
    {"subscription_plan_id": 1, "name": "Free", "price": Decimal("0.00")},
    {"subscription_plan_id": 2, "name": "Lite", "price": Decimal("5.00")},
    {"subscription_plan_id": 3, "name": "Standard", "price": Decimal("10.00")},
    {"subscription_plan_id": 4, "name": "Family", "price": Decimal("15.00")},
]
PAYMENTS = [
    (1, 1, "50.00", D(2024, 1, 10), 4),
    (2, 1, "5.00", D(2023, 6, 1), 2),
    (3, 2, "20.50", D(2023, 10, 30), 2),
    (4, 3, "10.00", D(2024, 2, 1), 1),
    (5, 4, "10.00", D(2024, 1, 31), 3),
    (6, 4, "20.00", D(2024, 1, 31), 3),
    (7, 6, "10.00", D(2024, 2, 10), None),
]


def _folder():
    return make_folder({
        "listeners": [{"userid": u, "username": f"user{u}", "email": f"u{u}@example.test", "password": "made-up"} for u in range(1, 7)],
        "subscription_plans": PLANS,
        "payments": [
            {"payment_id": p, "user_id": u, "amount": Decimal(a), "date": d, "subscription_plan_id": plan, "method": "card"}
            for p, u, a, d, plan in PAYMENTS
        ],
        "tracks": [
            {"trackid": 1, "title": "long", "artistid": 1, "albumid": 1, "playcount": 999_999_999, "duration": "1900-01-01 23:59:59"},
            {"trackid": 2, "title": "short", "artistid": 2, "albumid": 1, "playcount": 3, "duration": "00:03:30"},
            {"trackid": 3, "title": "bad", "artistid": 3, "albumid": 1, "playcount": 3, "duration": "00:61:00"},
        ],
        "artists": [{"artistid": 1, "name": "Same"}, {"artistid": 2, "name": "Same"}, {"artistid": 3, "name": "Other"}],
        "plays": [
            {"play_id": 1, "userid": 1, "trackid": 1, "date": D(2023, 5, 31), "playcount": 1, "received_at": dt.datetime(2023, 5, 31, 12, tzinfo=dt.timezone.utc)},
            {"play_id": 2, "userid": 1, "trackid": 2, "date": D(2023, 12, 1), "playcount": 2, "received_at": dt.datetime(2023, 12, 1, 12, tzinfo=dt.timezone.utc)},
            {"play_id": 2, "userid": 1, "trackid": 2, "date": D(2023, 12, 1), "playcount": 2, "received_at": dt.datetime(2024, 2, 1, 12, tzinfo=dt.timezone.utc)},
            {"play_id": 3, "userid": 1, "trackid": 1, "date": D(2024, 1, 10), "playcount": None, "received_at": dt.datetime(2024, 1, 10, 12, tzinfo=dt.timezone.utc)},
            {"play_id": 4, "userid": 1, "trackid": 99, "date": D(2024, 1, 10), "playcount": 5, "received_at": dt.datetime(2024, 1, 10, 12, tzinfo=dt.timezone.utc)},
        ],
    })


def test_dim_user_coverage_edges(spark):
    folder = _folder()
    got = {r["userid"]: r for r in dimensions.dim_user(
        *(star.Star(spark, folder).src[t] for t in ("listeners", "payments", "subscription_plans")), as_of=D(2024, 3, 1)
    ).collect()}
    assert (got[1]["startdate"], got[1]["enddate"], got[1]["iscurrent"]) == (D(2024, 1, 10), D(2024, 4, 19), True)
    assert (got[2]["startdate"], got[2]["enddate"], got[2]["iscurrent"]) == (D(2023, 10, 30), D(2024, 3, 1), True)
    assert (got[3]["enddate"], got[3]["iscurrent"]) == (None, False)
    assert (got[4]["startdate"], got[4]["enddate"], got[4]["iscurrent"]) == (D(2024, 1, 31), D(2024, 3, 31), True)
    assert (got[5]["startdate"], got[5]["enddate"], got[5]["iscurrent"]) == (None, None, False)
    assert (got[6]["startdate"], got[6]["enddate"], got[6]["iscurrent"]) == (D(2024, 2, 10), None, False)
    assert "password" not in dimensions.dim_user(*(star.Star(spark, folder).src[t] for t in ("listeners", "payments", "subscription_plans"))).columns


def test_last_known_pick_mixes_rows(spark):
    src = star.Star(spark, _folder()).src
    got = {r["userid"]: r for r in dimensions.dim_user(
        src["listeners"], src["payments"], src["subscription_plans"], as_of=D(2024, 3, 1), pick="last_known"
    ).collect()}
    assert (got[1]["startdate"], got[1]["enddate"], got[1]["iscurrent"]) == (D(2024, 1, 10), D(2024, 2, 9), False)


def test_fact_streaming_does_not_overflow(spark):
    got = {r["trackid"]: r["listeningtime"] for r in star.fact_streaming(spark, _folder()).collect()}
    assert got == {1: 86_398_999_913_601, 2: 630, 3: None}


def test_subscription_term_clamps_month_end(spark):
    got = {r["payment_id"]: r for r in facts.subscription_term(star.Star(spark, _folder()).src["payments"], D(2024, 2, 29)).collect()}
    assert got[5]["enddate"] == D(2024, 2, 29) and got[5]["iscurrent"] is False


def test_fact_play_takes_version_in_force(spark):
    rows = star.fact_play(spark, _folder()).collect()
    by_play = {(r["trackid"], r["dateid"]): r for r in rows}
    starts = sorted((r["startdate"] for r in rows), key=lambda d: (d is not None, d))
    assert starts == [None, D(2023, 6, 1), D(2024, 1, 10)]
    assert sum(r["playcount"] for r in rows) == 1 + 2 + 0  # repeated play once, NULL as 0, unknown track dropped
    assert len(by_play) == 3


def test_calendar_counts_down_never(spark):
    bounds = spark.createDataFrame([(D(2024, 2, 28), D(2024, 3, 1))], "lo date, hi date")
    assert [r["dateid"] for r in dimensions.dim_time(bounds).orderBy("dateid").collect()] == [1, 2, 3]
    reversed_bounds = spark.createDataFrame([(D(2024, 3, 1), D(2024, 2, 28))], "lo date, hi date")
    assert dimensions.dim_time(reversed_bounds).count() == 0


def test_namesakes_merge_in_artist_trend(spark):
    rows = reporting.artist_popularity_trend(spark, _folder()).collect()
    assert {(r["name"], r["year"], r["month"]) for r in rows} == {("Same", 2023, 5), ("Same", 2023, 12), ("Same", 2024, 1)}


def test_monthly_revenue_uses_plan_price(spark):
    got = {(r["year"], r["month"]): r["totalrevenue"] for r in reporting.monthly_revenue(spark, _folder()).collect()}
    assert got == {(2023, 6): Decimal("5.00"), (2023, 10): Decimal("5.00"), (2024, 1): Decimal("35.00"), (2024, 2): Decimal("0.00")}


def test_coupled_catalogue_requests(spark, scratch):
    """A delete waits for tracks to move away; a move into a deleted album is refused;
    an album of a just-created artist blocks that artist's deletion."""
    folder = make_folder({
        "artists": [{"artistid": 1, "name": "A"}, {"artistid": 2, "name": "B"}],
        "albums": [{"albumid": 1, "artistid": 1}, {"albumid": 2, "artistid": 1}, {"albumid": 3, "artistid": None}],
        "tracks": [{"trackid": 1, "albumid": 1, "artistid": None}, {"trackid": 2, "albumid": 1, "artistid": None}],
        "change_requests": [
            {"request_seq": 1, "action": "delete_album", "album_id": 1},          # rejected: two tracks
            {"request_seq": 2, "action": "add_track_to_album", "track_id": 1, "album_id": 2},
            {"request_seq": 3, "action": "add_track_to_album", "track_id": 2, "album_id": None},
            {"request_seq": 4, "action": "delete_album", "album_id": 1},          # deleted now
            {"request_seq": 5, "action": "add_track_to_album", "track_id": 2, "album_id": 1},  # rejected
            {"request_seq": 6, "action": "delete_album", "album_id": 1},          # not_found
            {"request_seq": 7, "action": "create_artist", "name": "C"},           # artist 9
            {"request_seq": 8, "action": "create_album", "artist_id": 9, "title": "new"},  # album 11
            {"request_seq": 9, "action": "delete_artist", "artist_id": 9},         # rejected: album 11
            {"request_seq": 10, "action": "delete_album", "album_id": 11},        # deleted
            {"request_seq": 11, "action": "delete_artist", "artist_id": 9},        # deleted
            {"request_seq": 12, "action": "create_album", "artist_id": 9, "title": "late"},  # rejected
            {"request_seq": 13, "action": "delete_artist", "artist_id": 2},        # deleted
            {"request_seq": 14, "action": "delete_album", "album_id": 2},         # rejected: track 1
            {"request_seq": 15, "action": "add_track_to_album", "track_id": 1, "album_id": 3},
            {"request_seq": 16, "action": "delete_album", "album_id": 2},         # deleted
            {"request_seq": 17, "action": "delete_artist", "artist_id": 1},        # deleted: albums 1, 2 gone
        ],
    })
    out = f"{scratch}/coupled"
    got = {r["request_seq"]: r["outcome"] for r in apply_change_requests(spark, folder, out=out).collect()}
    assert got == {
        1: "rejected", 2: "updated", 3: "updated", 4: "deleted", 5: "rejected", 6: "not_found",
        7: "inserted", 8: "inserted", 9: "rejected", 10: "deleted", 11: "deleted", 12: "rejected",
        13: "deleted", 14: "rejected", 15: "updated", 16: "deleted", 17: "deleted",
    }
    version = store.current_version(spark, out)
    assert sorted(r["albumid"] for r in spark.read.parquet(f"{version}/albums").collect()) == [3]
    assert sorted(r["artistid"] for r in spark.read.parquet(f"{version}/artists").collect()) == []


def test_like_payment_email_and_status_edges(spark, scratch):
    from encore.operators import changes, subscriptions
    from encore.sources.tables import SourceTables

    folder = make_folder({
        "listeners": [{"userid": 1, "email": "a@example.test"}, {"userid": 2, "email": "b@example.test"}],
        "tracks": [{"trackid": 10}, {"trackid": 11}],
        "track_likes": [
            {"likeid": 5, "userid": 2, "trackid": 11},
            {"likeid": 6, "userid": 2, "trackid": 11},  # the same pair stored twice
        ],
        "subscription_plans": PLANS,
        "subscriptions": [
            {"user_id": 1, "plan_id": 2, "start_date": D(2023, 1, 1), "end_date": D(2024, 2, 29)},
            {"user_id": 2, "plan_id": 2, "start_date": D(2023, 1, 1), "end_date": D(2024, 2, 28)},
            {"user_id": 2, "plan_id": 2, "start_date": D(2023, 6, 1), "end_date": None},
        ],
        "change_requests": [
            {"request_seq": 1, "action": "add_like", "user_id": 1, "track_id": 10},
            {"request_seq": 2, "action": "add_like", "user_id": 1, "track_id": 10},
            {"request_seq": 3, "action": "remove_like", "user_id": 2, "track_id": 11},
            {"request_seq": 4, "action": "remove_like", "user_id": 2, "track_id": 11},
            {"request_seq": 5, "action": "add_like", "user_id": None, "track_id": 10},
            {"request_seq": 6, "action": "add_like", "user_id": None, "track_id": 10},
            {"request_seq": 7, "action": "add_like", "user_id": 9, "track_id": 10},
            {"request_seq": 8, "action": "process_payment", "user_id": 1, "amount": Decimal("5.00"), "plan_id": 2, "method": "card"},
            {"request_seq": 9, "action": "process_payment", "user_id": 1, "amount": Decimal("5.00"), "plan_id": 99, "method": "card"},
            {"request_seq": 10, "action": "update_user_email", "user_id": 1, "email": "new@example.test"},
            {"request_seq": 11, "action": "update_user_email", "user_id": 1, "email": None},
            {"request_seq": 12, "action": "update_user_email", "user_id": 3, "email": "x@example.test"},
        ],
    })
    src = SourceTables(spark, folder)
    likes = changes.apply_like_requests(src["change_requests"], src["track_likes"], src["listeners"], src["tracks"])
    got = {r["request_seq"]: (r["outcome"], r["likeid"], r["removed"]) for r in likes.outcomes.collect()}
    assert got == {
        1: ("inserted", 7, None), 2: ("exists", None, None), 3: ("removed", None, 2), 4: ("not_found", None, 0),
        5: ("inserted", 11, None), 6: ("inserted", 12, None), 7: ("rejected", None, None),
    }
    assert sorted(r["likeid"] for r in likes.track_likes.collect()) == [7, 11, 12]

    pays = changes.apply_payment_requests(
        src["change_requests"], src["payments"], src["subscriptions"], src["listeners"], src["subscription_plans"], D(2024, 2, 29)
    )
    got = {r["request_seq"]: (r["outcome"], r["subscription_end"]) for r in pays.outcomes.collect()}
    assert got == {8: (changes.PAYMENT_WITH_PLAN, D(2025, 2, 28)), 9: (changes.PAYMENT_WITHOUT_PLAN, None)}
    assert pays.subscriptions.count() == 4 and pays.payments.count() == 2

    emails = changes.apply_email_requests(src["change_requests"], src["listeners"])
    assert {r["userid"]: r["email"] for r in emails.table.collect()} == {1: None, 2: "b@example.test"}
    assert {r["request_seq"]: r["outcome"] for r in emails.outcomes.collect()} == {10: "updated", 11: "updated", 12: "not_found"}

    status = {r["userid"]: r["status"] for r in subscriptions.subscription_status(src["listeners"], src["subscriptions"], D(2024, 2, 29)).collect()}
    assert status == {1: subscriptions.ACTIVE, 2: subscriptions.NO_SUBSCRIPTION}
    later = {r["userid"]: r["status"] for r in subscriptions.subscription_status(src["listeners"], src["subscriptions"], D(2024, 3, 1)).collect()}
    assert later[1] == subscriptions.EXPIRED


def test_audits_find_planted_violations(spark):
    from encore.plans import integrity

    folder = make_folder({
        "listeners": [{"userid": 1, "email": "x" * 256}, {"userid": 1}, {"userid": 2}],
        "artists": [{"artistid": None, "name": "nobody"}, {"artistid": 5, "name": "é" * 255}],
        "albums": [{"albumid": 1, "artistid": 99}, {"albumid": 2, "artistid": None}],
        "payments": [{"payment_id": 1, "user_id": 3, "method": "m" * 51, "subscription_plan_id": 8}],
    })
    keys = {(r["table_name"], r["key_value"], r["occurrences"]) for r in integrity.audit_primary_keys(spark, folder).collect()}
    assert keys == {("listeners", 1, 2), ("artists", None, 1)}
    refs = {(r["table_name"], r["column_name"], r["row_key"], r["missing_value"]) for r in integrity.audit_foreign_keys(spark, folder).collect()}
    assert refs == {("albums", "artistid", 1, 99), ("payments", "user_id", 1, 3), ("payments", "subscription_plan_id", 1, 8)}
    limits = {(r["table_name"], r["column_name"], r["row_key"], r["length"]) for r in integrity.audit_column_limits(spark, folder).collect()}
    assert limits == {("listeners", "email", 1, 256), ("payments", "method", 1, 51)}


def test_plays_are_not_sorted_to_find_known_tracks(spark):
    plays = spark.createDataFrame([(1, 5), (1, 5), (2, 6), (3, None)], "userid long, trackid long")
    known = facts.of_known_tracks(plays, spark.createDataFrame([(5,), (7,)], "trackid long"))
    assert sorted(r["userid"] for r in known.collect()) == [1, 1]
    plan = known._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Sort " not in plan
