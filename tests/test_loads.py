"""CSV loads and typing on small made-up files: what is refused, what loads, what is skipped."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.operators.loads import conform_schema
from encore.operators.sketches import approx_top_tracks
from encore.operators.subscriptions import coverage_spans
from encore.plans import ingest
from encore.schemas import OPERATIONAL
from encore.sources import csv, store

ROWS = {
    "listeners": ["1,Ann,ann@x.org,pw", "2,Bob,bob@x.org,pw"],
    "subscription_plans": ["1,Basic,5.00,"],
    "payments": ["1,1,5.00,2024-01-02,1,card", "2,2,7.5,2024-02-02,,card"],
}


def write_files(root, changed=None, header=None):
    """Headed files of all operational tables; those without rows here hold a header only."""
    for table, schema in OPERATIONAL.items():
        os.makedirs(f"{root}/{table}")
        names = (header or {}).get(table) or ",".join(schema.fieldNames())
        with open(f"{root}/{table}/part-0.csv", "w") as f:
            f.write("\n".join([names, *(changed or {}).get(table, ROWS.get(table, []))]) + "\n")
    return root


def loaded(spark, root, target, **options):
    return {r["table_name"]: tuple(r)[1:] for r in ingest.ingest_all(spark, root, target, **options).collect()}


def test_clean_files_load_and_known_keys_are_skipped(spark, tmp_path):
    target = str(tmp_path / "store")
    assert loaded(spark, write_files(str(tmp_path / "a")), target)["payments"] == (2, 2, True)
    more = {"payments": [*ROWS["payments"], "3,2,1.00,2024-03-01,1,cash"]}
    again = loaded(spark, write_files(str(tmp_path / "b"), more), target)
    assert again["payments"] == (3, 1, True) and again["listeners"] == (2, 0, True)


@pytest.mark.parametrize(
    "row",
    ["3,9,1.00,2024-03-01,1,x", ",1,1.00,2024-03-01,1,x", "1,1,1.00,2024-03-01,1,x", "3,1,1.005,2024-03-01,1,x", "3,1,1.00,2024-13-01,1,x", "3,1"],
    ids=["orphan", "null key", "repeated key", "third decimal", "no such date", "short record"],
)
def test_a_bad_row_keeps_its_table_out(spark, tmp_path, row):
    found = loaded(spark, write_files(str(tmp_path / "a"), {"payments": [*ROWS["payments"], row]}), str(tmp_path / "store"))
    assert found["payments"] == (3, 0, False) and found["listeners"] == (2, 2, True)


def test_wrong_headers_keep_only_their_table_out(spark, tmp_path):
    wrong = {"payments": "payment_id,user_id,amount", "subscription_plans": "id,name,price,description"}
    found = loaded(spark, write_files(str(tmp_path / "a"), header=wrong), str(tmp_path / "store"))
    assert found["payments"] == (2, 0, False) and found["subscription_plans"] == (1, 0, False)
    assert found["listeners"] == (2, 2, True)


def test_payments_without_a_plan_load_only_when_asked_for(spark, tmp_path):
    five = {"payments": "Payment_ID,User_ID,Amount,Date,Method"}
    rows = {"payments": ["1,1,5.00,2024-01-02,card", '2,2,7.50,,""']}
    root = write_files(str(tmp_path / "a"), rows, five)
    assert loaded(spark, root, str(tmp_path / "s1"))["payments"] == (2, 0, False)
    assert loaded(spark, root, str(tmp_path / "s2"), payments_without_plan=True)["payments"] == (2, 2, True)
    read = csv.load_payments_without_plan(spark, f"{root}/payments", OPERATIONAL["payments"]).orderBy("payment_id").collect()
    assert [r["amount"] for r in read] == [Decimal("5.00"), Decimal("7.50")]
    assert all(r["subscription_plan_id"] is None for r in read) and read[1]["method"] == ""
    full = write_files(str(tmp_path / "b"))
    with pytest.raises(ValueError, match="header"):
        csv.load_payments_without_plan(spark, f"{full}/payments", OPERATIONAL["payments"])


def test_amounts_are_never_rounded(spark):
    schema = T.StructType([T.StructField("amount", T.DecimalType(10, 2))])
    good = spark.createDataFrame([("20.500",), ("3",), (None,)], "amount string")
    assert [r[0] for r in conform_schema(good, schema).collect()] == [Decimal("20.50"), Decimal("3.00"), None]
    with pytest.raises(Exception, match="cannot hold"):
        conform_schema(spark.createDataFrame([("20.505",)], "amount string"), schema).collect()


def test_a_far_end_date_covers_all_later_periods(spark):
    def day(text):
        return dt.date.fromisoformat(text)

    periods = [("2024-01-01", "2024-01-01"), ("2024-01-03", "2024-01-03"), ("2024-01-01", "9999-12-31")]
    rows = spark.createDataFrame([(1, day(a), day(b)) for a, b in periods], "user_id long, start_date date, end_date date")
    found = coverage_spans(rows, spark.createDataFrame([(1,)], "userid long")).collect()
    assert [tuple(r) for r in found] == [(1, day("2024-01-01"), day("9999-12-31"), 3)]


def test_a_session_without_a_shared_folder_is_refused():
    class Session:
        class sparkContext:
            @staticmethod
            def getConf():
                return {}

            @staticmethod
            def getCheckpointDir():
                return None

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        store.work_root(Session())


def test_amounts_load_in_any_notation_if_exact(spark):
    schema = T.StructType([T.StructField("amount", T.DecimalType(10, 2))])

    def loaded(text):
        return conform_schema(spark.createDataFrame([(text,)], "amount string"), schema).collect()[0][0]

    for text, value in [("1.2345e2", "123.45"), ("5E-2", "0.05"), ("-2.50e+0", "-2.50"), ("0e5", "0.00"), ("1e7", "10000000.00"), ("7.5000", "7.50")]:
        assert loaded(text) == Decimal(value)
    for text in ("5e-3", "1.2345e1", "1e8", "1e-40", "0.001", "2e", "99999999.999"):
        with pytest.raises(Exception, match="cannot hold"):
            loaded(text)


def test_tracks_without_plays_fill_up_the_most_played(spark):
    plays = spark.createDataFrame([(1, 5, 7, 3, 1)], "play_id long, userid long, trackid long, playcount int, received_at int").withColumn("date", F.lit("2024-01-01"))
    tracks = spark.createDataFrame([(i, f"t{i}") for i in range(12)], "trackid long, title string")
    found = approx_top_tracks(plays, tracks).collect()
    assert [(r.trackid, r.totalplays) for r in found] == [(7, 3)] + [(i, 0) for i in (0, 1, 2, 3, 4, 5, 6, 8, 9)]
