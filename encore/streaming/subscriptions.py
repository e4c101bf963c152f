"""An event for every subscription that runs out, while subscriptions stream in.

Periods of one listener that overlap or touch make up one span of coverage.  A span is a
session window that stays open until the day after its last covered day, so Spark keeps only
spans that a renewal can still extend and writes each span once, when the watermark has
passed that day.  The watermark follows the start dates of all listeners' subscriptions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from encore.operators.dimensions import DEFAULT_AS_OF, as_date
from encore.schemas import FEEDS
from encore.sources import store
from encore.streaming.plays import _start
from encore.streaming.sinks import BatchFolders

EXPIRY_SCHEMA = "userid long, span_start date, expired_on date"


def read_subscription_stream(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    """The subscriptions under ``source`` as a stream with the declared schema."""
    reader = spark.readStream.schema(FEEDS["subscriptions"])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


def close_day(spark: SparkSession, source: str, day: dt.date) -> None:
    """Tell the stream that every subscription starting up to ``day`` has arrived.

    Writes a row without a listener that starts on the next day.  It moves the clock when
    no new subscription does.
    """
    row = (None, None, day + dt.timedelta(days=1), None)
    spark.createDataFrame([row], FEEDS["subscriptions"]).coalesce(1).write.parquet(f"{source}/closed-{day}-{store.stamp()}")


def start_subscription_expiries(
    spark: SparkSession, subscriptions: DataFrame, listeners: DataFrame, state: str,
    patience: str = "0 days", available_now: bool = True,
) -> StreamingQuery:
    """Write one event per span of a known listener that ended without renewal.

    Subscriptions arrive by start date; those that come up to ``patience`` late still count.
    Periods without an end, or that end before they start, cover nothing.
    """
    sink = BatchFolders(spark, f"{state}/batches")
    # Half a day more than the day after the end: a renewal on that day falls inside.
    covered = F.make_interval(days=F.datediff("end_date", "start_date") + 1, hours=F.lit(12))
    begun = subscriptions.withColumn("begins", F.col("start_date").cast("timestamp")).withWatermark("begins", patience)
    spans = begun.groupBy("user_id", F.session_window("begins", F.when(F.col("end_date") >= F.col("start_date"), covered))).agg(
        F.min("start_date").alias("span_start"), F.max("end_date").alias("span_end")
    )
    ended = spans.select(F.col("user_id").alias("userid"), "span_start", F.date_add("span_end", 1).alias("expired_on"))

    # Listeners are looked up after the spans: rows dropped earlier would not move the clock.
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        sink.write(batch_id, {"expiries": batch.join(listeners.select("userid"), "userid", "left_semi")})

    return _start(spark, ended, each_batch, state, available_now)


def stored_expiries(spark: SparkSession, state: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Events written so far for coverage that had run out by the day ``as_of``."""
    events = BatchFolders(spark, f"{state}/batches").read("expiries", spark.createDataFrame([], EXPIRY_SCHEMA).schema)
    return events.where(F.col("expired_on") <= as_date(as_of))
