"""Streaming jobs end equal to their batch counterparts, also across a stop and restart."""

import datetime as dt
import os

from pyspark.sql import functions as F
from encore.plans import changes
from encore.plans.star import Star
from encore.sources import store
from encore.sources.tables import SourceTables
from encore.streaming import requests as request_streams
from tests.conftest import rows_of_spark


def write_arrivals(df, chunk, source, which):
    """Write the chunks selected by ``which`` (a slice) in order, one folder per chunk."""
    keys = [r["c"] for r in df.select(chunk.alias("c")).distinct().orderBy("c").collect()][which]
    for key in keys:
        df.where(chunk == F.lit(key)).coalesce(1).write.parquet(f"{source}/chunk-{key}")


def test_request_stream_equals_batch(spark, scratch, odd):
    src = SourceTables(spark, odd)
    chunk = F.lpad((F.col("request_seq") / 700).cast("long").cast("string"), 6, "0")
    source, state = os.path.join(scratch, "requests-in"), os.path.join(scratch, "requests-state")
    # Every fortieth request comes a file late.
    late = F.col("request_seq") % 40 == 0
    requests = src["change_requests"].withColumn("chunk", F.when(late, F.lpad((F.col("request_seq") / 700 + 1).cast("long").cast("string"), 6, "0")).otherwise(chunk))

    def run():
        stream = request_streams.read_request_stream(spark, f"{source}/*", 1)
        request_streams.start_change_requests(spark, stream, src, state, patience=dt.timedelta(days=3)).awaitTermination()

    write_arrivals(requests, F.col("chunk"), source, slice(0, 3))
    run()
    assert request_streams.waiting_requests(spark, state).count() > 0
    write_arrivals(requests, F.col("chunk"), source, slice(3, None))
    run()
    assert request_streams.applied_outcomes(spark, state).count() > 0
    request_streams.release_requests(spark, src, state)
    request_streams.release_requests(spark, src, state)
    out = os.path.join(scratch, "requests-batch")
    batch = changes.apply_change_requests(spark, odd, out=out)
    assert rows_of_spark(request_streams.applied_outcomes(spark, state)) == rows_of_spark(batch)
    final = request_streams.current_tables(spark, state, src)
    version = store.current_version(spark, out)
    for table in ["track_likes", "payments", "subscriptions", "listeners", "playlists", "artists", "albums", "tracks"]:
        assert rows_of_spark(final[table]) == rows_of_spark(spark.read.parquet(f"{version}/{table}")), table
