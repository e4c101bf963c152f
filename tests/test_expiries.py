"""Expiry events of a stream equal the coverage spans that ended, also across a restart."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from encore.operators.subscriptions import coverage_spans
from encore.sources.tables import SourceTables
from encore.streaming import subscriptions as streams
from tests.conftest import rows_of_spark
from tests.test_streaming import write_arrivals

AS_OF = dt.date(2025, 1, 1)


def run(spark, source, listeners, state):
    stream = streams.read_subscription_stream(spark, f"{source}/*", 1)
    streams.start_subscription_expiries(spark, stream, listeners, state).awaitTermination()


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_events_equal_ended_spans(spark, request, tmp_path, folder):
    src = SourceTables(spark, request.getfixturevalue(folder))
    source, state = str(tmp_path / "in"), str(tmp_path / "state")
    write_arrivals(src["subscriptions"], F.year("start_date"), source, slice(0, 4))
    run(spark, source, src["listeners"], state)
    early = rows_of_spark(streams.stored_expiries(spark, state))
    write_arrivals(src["subscriptions"], F.year("start_date"), source, slice(4, None))
    streams.close_day(spark, source, AS_OF)
    run(spark, source, src["listeners"], state)
    got = rows_of_spark(streams.stored_expiries(spark, state))
    spans = coverage_spans(src["subscriptions"], src["listeners"]).where(F.col("span_end") < F.lit(AS_OF))
    assert got == rows_of_spark(spans.select("userid", "span_start", F.date_add("span_end", 1)))
    assert early and set(early) < set(got)


def test_a_renewal_on_the_next_day_extends(spark, tmp_path):
    def day(n):
        return dt.date(2024, 12, 1) + dt.timedelta(n)

    source, state = str(tmp_path / "in"), str(tmp_path / "state")
    batches = [
        [(1, 7, day(0), day(4)), (2, 7, day(0), day(4)), (3, 7, day(0), day(30)), (4, 7, day(0), day(31)), (5, 7, day(2), day(1)), (6, 7, day(2), None), (8, 7, day(0), day(1))],
        [(1, 7, day(5), day(9)), (1, 7, day(5), day(9))],  # touches the first period; delivered twice
        [(2, 7, day(6), day(9))],  # one day without cover between
    ]
    for n, rows in enumerate(batches):
        spark.createDataFrame(rows, "user_id long, plan_id long, start_date date, end_date date").coalesce(1).write.parquet(f"{source}/part-{n}")
    streams.close_day(spark, source, AS_OF)
    run(spark, source, spark.range(1, 8).withColumnRenamed("id", "userid"), state)
    got = sorted(map(tuple, streams.stored_expiries(spark, state).collect()))
    assert got == [(1, day(0), day(10)), (2, day(0), day(5)), (2, day(6), day(10)), (3, day(0), day(31))]
