"""Laws of the loads, CSV round trips and warehouse jobs."""

import os

import pytest
from pyspark.sql import functions as F

from encore.operators import loads, reports, sketches
from encore.operators.facts import daily_plays
from encore.plans import ingest, publish, warehouse
from encore.plans.star import WAREHOUSE_TABLES, Star
from encore.schemas import OPERATIONAL
from encore.sources import csv, store
from encore.sources.tables import SourceTables
from tests.conftest import rows_of_spark


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_insert_missing_law(spark, odd):
    payments = SourceTables(spark, odd)["payments"]
    target = payments.where(F.col("payment_id") % 3 == 0)
    new = loads.insert_missing(payments, target, "payment_id")
    assert new.count() == payments.where(F.col("payment_id") % 3 != 0).count()
    assert loads.insert_missing(payments, target.unionByName(new), "payment_id").count() == 0


def test_load_new_rows_matches_null_keys(spark, odd):
    incoming = Star(spark, odd).dim_user_history
    stored = incoming.where(F.col("userid") % 2 == 0)
    new = loads.load_new_rows(incoming, stored, ["userid", "startdate"])
    assert new.columns == incoming.columns
    assert new.where(F.col("userid") % 2 == 0).count() == 0
    assert new.count() == incoming.where(F.col("userid") % 2 == 1).count()
    assert loads.load_new_rows(incoming, stored.unionByName(new), ["userid", "startdate"]).count() == 0


def test_conform_schema_round_trip_and_failure(spark, odd):
    payments = SourceTables(spark, odd)["payments"]
    text = payments.select([F.col(c).cast("string").alias(c) for c in reversed(payments.columns)])
    assert same_rows(loads.conform_schema(text, OPERATIONAL["payments"]), payments)
    broken = text.limit(3).withColumn("amount", F.lit("12345678901.00"))
    with pytest.raises(Exception, match="cannot hold value"):
        loads.conform_schema(broken, OPERATIONAL["payments"]).collect()


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_csv_export_reads_back_unchanged(spark, request, scratch, folder):
    path = request.getfixturevalue(folder)
    src = SourceTables(spark, path)
    root = os.path.join(scratch, f"export-{folder}")
    counts = {r["table_name"]: r["rows_written"] for r in ingest.export_tables_csv(spark, path, out=root).collect()}
    version = store.current_version(spark, root)
    for table in OPERATIONAL:
        back = csv.load_csv_table(spark, f"{version}/{table}", OPERATIONAL[table])
        assert counts[table] == src[table].count()
        assert same_rows(back, src[table]), table


def test_csv_reader_edge_cases(spark, scratch):
    path = os.path.join(scratch, "edge.csv")
    with open(path, "w") as f:
        # made-up rows for the test: quoted newline, doubled quote, quoted empty, bare empty
        f.write('subscription_plan_id,name,price,description\n1,"a\nb",1.00,x\n2,"say ""hi""",2.00,""\n3,n,3.00,\n')
    rows = {r[0]: r for r in csv.load_csv_table(spark, path, OPERATIONAL["subscription_plans"]).collect()}
    assert rows[1]["name"] == "a\nb" and rows[2]["name"] == 'say "hi"'
    assert rows[2]["description"] == "" and rows[3]["description"] is None
    short = os.path.join(scratch, "short.csv")
    with open(short, "w") as f:
        f.write("subscription_plan_id,name,price,description\n1,only\n")
    with pytest.raises(Exception, match="wrong number of fields"):
        csv.load_csv_table(spark, short, OPERATIONAL["subscription_plans"]).collect()
    header = os.path.join(scratch, "header.csv")
    with open(header, "w") as f:
        f.write("id,name,price,description\n1,a,1.00,b\n")
    with pytest.raises(Exception):
        csv.load_csv_table(spark, header, OPERATIONAL["subscription_plans"]).collect()


def test_ingest_twice_inserts_nothing(spark, scratch, odd):
    src = SourceTables(spark, odd)
    exports = os.path.join(scratch, "ingest-exports")
    ingest.export_tables(spark, {t: src[t] for t in OPERATIONAL}, exports)
    csv_root = store.current_version(spark, exports)
    target = os.path.join(scratch, "ingest-store")
    first = {r["table_name"]: r for r in ingest.ingest_all(spark, csv_root, target).collect()}
    assert first["artists"]["loaded"] and first["artists"]["rows_inserted"] == src["artists"].count()
    assert not first["listeners"]["loaded"]  # some e-mails exceed 255 characters
    second = ingest.ingest_all(spark, csv_root, target).collect()
    assert all(r["rows_inserted"] == 0 for r in second)


def _counts(spark, root):
    stored = warehouse.read_warehouse(spark, root)
    return {t: stored[t].count() for t in WAREHOUSE_TABLES}


def test_build_twice_then_resume_after_crash(spark, scratch, sf):
    root = os.path.join(scratch, "wh-once")
    first = {r["table_name"]: r["rows_inserted"] for r in warehouse.build_warehouse(spark, sf, root).collect()}
    star = Star(spark, sf)
    assert first == {t: star[t].count() for t in WAREHOUSE_TABLES}
    again = warehouse.build_warehouse(spark, sf, root).collect()
    assert all(r["rows_inserted"] == 0 for r in again)

    class Crash(Exception):
        pass

    class CrashingStar(Star):
        def __getitem__(self, name):
            if name == "fact_streaming":
                raise Crash(name)
            return super().__getitem__(name)

    crashed = os.path.join(scratch, "wh-crashed")
    with pytest.raises(Crash):
        warehouse.load_warehouse(spark, CrashingStar(spark, sf), crashed)
    # a load that never committed: rows written, no _SUCCESS
    Star(spark, sf).fact_streaming.limit(7).write.parquet(f"{crashed}/fact_streaming/load-partial")
    os.remove(f"{crashed}/fact_streaming/load-partial/_SUCCESS")
    resumed = {r["table_name"]: r["row_count"] for r in warehouse.resume_build_warehouse(spark, sf, crashed).collect()}
    assert resumed == first
    for t in WAREHOUSE_TABLES:
        a = warehouse.read_warehouse(spark, crashed)[t]
        b = warehouse.read_warehouse(spark, root)[t]
        assert same_rows(a, b), t


def test_incremental_load_keeps_origin_and_appends_new_keys(spark, scratch, sf):
    src = SourceTables(spark, sf)
    old = SourceTables(spark, sf, {t: src[t].where(F.col(src[t].columns[0]) % 2 == 0) for t in OPERATIONAL})
    root = os.path.join(scratch, "wh-incremental")
    warehouse.build_warehouse_into(spark, old, root)
    origin = warehouse.stored_origin(spark, root)
    before = _counts(spark, root)
    added = {r["table_name"]: r["rows_inserted"] for r in warehouse.build_warehouse_into(spark, src, root).collect()}
    after = _counts(spark, root)
    assert all(after[t] == before[t] + added[t] for t in WAREHOUSE_TABLES)
    assert warehouse.stored_origin(spark, root) == origin
    assert added["dim_artist"] == src["artists"].where(F.col("artistid") % 2 == 1).count()


def test_rebuild_and_reports_from_stored_warehouse(spark, scratch, sf):
    base = os.path.join(scratch, "wh-versions")
    warehouse.rebuild_warehouse(spark, sf, base)
    stored = warehouse.current_warehouse(spark, base)
    from_store = publish.warehouse_reports(stored)
    from_star = publish.star_reports(Star(spark, sf))
    for name in publish.REPORT_NAMES:
        assert rows_of_spark(from_store[name]) == rows_of_spark(from_star[name]), name
    counts = {r["report_name"]: r["row_count"] for r in publish.publish_reports(spark, sf, os.path.join(scratch, "pub")).collect()}
    assert counts == {n: from_star[n].count() for n in publish.REPORT_NAMES}


def test_restated_months_equal_full_recompute(spark, sf):
    src = SourceTables(spark, sf)
    plays, tracks = src["plays"], src["tracks"]
    cutoff = F.lit("2025-01-01 00:00:00").cast("timestamp")
    stored = reports.user_engagement(daily_plays(plays.where(F.col("received_at") < cutoff), tracks))
    restated = publish.restate_user_engagement(plays, tracks, plays.where(F.col("received_at") >= cutoff))
    full = reports.user_engagement(daily_plays(plays, tracks))
    assert restated.count() > 0
    assert rows_of_spark(publish.replace_months(stored, restated)) == rows_of_spark(full)


def test_sketch_errors_are_within_bounds(spark, sf):
    src = SourceTables(spark, sf)
    star = Star(spark, sf)
    exact = {(r["year"], r["month"]): r["monthlyactiveusers"] for r in reports.monthly_active_users(star.known_track_plays).collect()}
    approx = {(r["year"], r["month"]): r["monthlyactiveusers"] for r in sketches.approx_monthly_active_users(star.known_track_plays).collect()}
    assert exact.keys() == approx.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)

    per_artist = (
        src["plays"].join(src["tracks"].select("trackid", "artistid"), "trackid")
        .join(src["artists"].select("artistid"), "artistid")
        .groupBy("artistid").agg(F.countDistinct("userid").alias("n"))
    )
    exact_a = {r["artistid"]: r["n"] for r in per_artist.collect()}
    approx_a = {r["artistid"]: r["listeners"] for r in sketches.approx_artist_listeners(src["plays"], src["tracks"], src["artists"]).collect()}
    assert exact_a.keys() == approx_a.keys()
    assert all(abs(approx_a[k] - exact_a[k]) <= 0.05 * exact_a[k] for k in exact_a)

    totals = {r["trackid"]: r["p"] for r in star.daily_plays.groupBy("trackid").agg(F.sum("playcount").alias("p")).collect()}
    n = sum(totals.values())
    kth = sorted(totals.values(), reverse=True)[9]
    top = sketches.approx_top_tracks(src["plays"], src["tracks"], 10).collect()
    assert len(top) == 10
    assert all(abs(r["totalplays"] - totals[r["trackid"]]) <= 0.001 * n for r in top)
    assert all(totals[r["trackid"]] >= kth - 0.002 * n for r in top)
    must = {t for t, v in totals.items() if v > kth + 0.002 * n}
    assert must <= {r["trackid"] for r in top}
