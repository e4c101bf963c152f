"""Change requests applied continuously as they arrive.

Each micro-batch applies its requests, in ``request_seq`` order, to the table versions
left by the previous batch, with the batch operators of ``encore.operators.changes``.
Generated ids use the greatest ids of the tables as they were when the stream first
started (recorded once under the state folder), so the stream produces exactly the ids
and tables of one batch run over all requests.

A batch writes the new versions of the tables its actions change plus the outcome of
every request, and commits them together (``BatchFolders``).  Requests with a
``request_seq`` already applied are skipped, so a replayed batch or file changes
nothing.

Requests may arrive out of order.  A batch therefore keeps back requests made less than
``patience`` before the newest one, and all later ones, and stores them with its outcome
for the next batch; ``release_requests`` applies what is still kept back when the feed has
ended.  A request that comes even later cannot be ordered any more and stops the stream
with an error.  Tables are Parquet, so a changed table is
rewritten whole; a trigger interval of minutes to hours amortises that.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from encore.operators.dimensions import DEFAULT_AS_OF
from encore.plans.changes import apply_all, base_ids
from encore.schemas import FEEDS, OPERATIONAL, SOURCES
from encore.sources import store
from encore.sources.tables import SourceTables, conform
from encore.streaming.plays import _start
from encore.streaming.sinks import BatchFolders

# Tables each action may change.
CHANGED_BY = {
    "add_like": ["track_likes"],
    "remove_like": ["track_likes"],
    "process_payment": ["payments", "subscriptions"],
    "create_album": ["albums"],
    "create_artist": ["artists"],
    "delete_album": ["albums"],
    "delete_artist": ["artists"],
    "update_user_email": ["listeners"],
    "update_playlist_title": ["playlists"],
    "create_playlist": ["playlists"],
    "add_track_to_album": ["tracks"],
}

OUTCOME_SCHEMA = "request_seq long, action string, outcome string"
STATE_TABLES = [*OPERATIONAL, "subscriptions"]


def read_request_stream(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    """The change-request feed under ``source`` as a stream with the declared schema."""
    reader = spark.readStream.schema(FEEDS["change_requests"])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


def _fixed_ids(spark: SparkSession, state: str, src: SourceTables) -> dict[str, int]:
    path = f"{state}/_base_ids"
    if not store.exists(spark, path):
        store.touch(spark, path, json.dumps(base_ids(src)))
    return json.loads(store.read_text(spark, path))


def current_tables(spark: SparkSession, state: str, src: SourceTables) -> SourceTables:
    """The newest committed version of every table, falling back to the starting tables."""
    sink = BatchFolders(spark, f"{state}/batches")
    given = {}
    for folder in sink.folders():
        for table in STATE_TABLES:
            if store.exists(spark, f"{folder}/{table}/_SUCCESS"):
                given[table] = conform(spark.read.parquet(f"{folder}/{table}"), SOURCES[table])
    merged = {t: given.get(t, src[t]) for t in STATE_TABLES}
    return SourceTables(spark, src.folder, {**merged, "subscription_plans": src["subscription_plans"]})


def applied_outcomes(spark: SparkSession, state: str) -> DataFrame:
    """The outcome of every request applied so far."""
    sink = BatchFolders(spark, f"{state}/batches")
    return sink.read("outcomes", spark.createDataFrame([], OUTCOME_SCHEMA).schema)


def waiting_requests(spark: SparkSession, state: str) -> DataFrame:
    """Requests that arrived but are kept back, as earlier ones may still come."""
    newest = BatchFolders(spark, f"{state}/batches").latest()
    schema = FEEDS["change_requests"]
    return spark.read.schema(schema).parquet(f"{newest}/waiting") if newest else spark.createDataFrame([], schema)


def _results(spark: SparkSession, src: SourceTables, state: str, ready: DataFrame, as_of, ids: dict[str, int]) -> dict[str, DataFrame]:
    """Outcomes of ``ready`` and new versions of the tables that its actions may change."""
    actions = [r["action"] for r in ready.select("action").distinct().collect()]
    if not actions:
        return {"outcomes": spark.createDataFrame([], OUTCOME_SCHEMA)}
    tables, outcomes = apply_all(spark, current_tables(spark, state, src), ready, as_of, ids)
    changed = sorted({t for a in actions for t in CHANGED_BY.get(a, [])})
    return {**{t: conform(tables[t], SOURCES[t]) for t in changed}, "outcomes": outcomes}


def start_change_requests(
    spark: SparkSession, requests: DataFrame, src: SourceTables, state: str,
    as_of=DEFAULT_AS_OF, available_now: bool = True, patience: dt.timedelta = dt.timedelta(hours=1),
) -> StreamingQuery:
    """Apply a stream of change requests to the tables of ``src``, keeping state under ``state``."""
    ids = _fixed_ids(spark, state, src)
    sink = BatchFolders(spark, f"{state}/batches")
    made = F.unix_micros("requested_at")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        if sink.committed(batch_id):
            return
        applied = applied_outcomes(spark, state)
        done = applied.agg(F.max("request_seq")).first()[0] or 0
        late = batch.where(F.col("request_seq") <= done).join(applied.select("request_seq"), "request_seq", "left_anti")
        if not late.isEmpty():
            raise ValueError("a change request arrived after later requests were applied")
        here = batch.where(F.col("request_seq") > done).unionByName(waiting_requests(spark, state))
        here = store.materialize(here.dropDuplicates(["request_seq"]), "request-batch")
        newest = here.agg(F.max(made)).first()[0] or 0
        recent = made > newest - patience // dt.timedelta(microseconds=1)
        first_kept = here.where(recent).agg(F.min("request_seq")).first()[0]
        kept = F.lit(False) if first_kept is None else F.col("request_seq") >= first_kept
        sink.write(batch_id, {**_results(spark, src, state, here.where(~kept), as_of, ids), "waiting": here.where(kept)})

    return _start(spark, requests, each_batch, state, available_now)


def release_requests(spark: SparkSession, src: SourceTables, state: str, as_of=DEFAULT_AS_OF) -> None:
    """Apply the requests kept back, once no earlier ones can come; the stream must be stopped."""
    waiting = waiting_requests(spark, state)
    if not waiting.isEmpty():
        results = _results(spark, src, state, waiting, as_of, _fixed_ids(spark, state, src))
        BatchFolders(spark, f"{state}/batches").write_after({**results, "waiting": waiting.limit(0)})
