"""Exactly-once batch folders for ``foreachBatch`` sinks.

Structured Streaming may run a micro-batch again after a failure, with the same batch id
and the same rows.  A sink that writes each batch to its own folder and commits it with
a marker named by the batch id can therefore skip a batch it already committed, and a
reader that only takes committed folders never sees a half-written one.  Nothing is
overwritten or deleted.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from encore.sources import store


class BatchFolders:
    """Committed per-batch outputs under ``root``: ``<root>/batch-<id>-<stamp>/`` folders
    and ``<root>/_committed/batch-<id>`` markers naming the folder of each batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _marker(self, batch_id: int) -> str:
        return f"{self.root}/_committed/batch-{batch_id:012d}"

    def committed(self, batch_id: int) -> bool:
        return store.exists(self.spark, self._marker(batch_id))

    def write(self, batch_id: int, outputs: dict[str, DataFrame]) -> None:
        """Write every named output of one batch, then commit the batch; a replayed
        batch that is already committed is skipped."""
        if not self.committed(batch_id):
            self._commit(f"batch-{batch_id:012d}", outputs)

    def write_after(self, outputs: dict[str, DataFrame]) -> None:
        """Commit outputs that no batch of the stream holds, to be read after the newest one."""
        self._commit(f"{(self._markers() or ['batch'])[-1]}-after", outputs)

    def _commit(self, marker: str, outputs: dict[str, DataFrame]) -> None:
        folder = f"{self.root}/{marker}-{store.stamp()}"
        store.together(*(partial(df.write.mode("errorifexists").parquet, f"{folder}/{name}") for name, df in outputs.items()))
        store.touch(self.spark, f"{self.root}/_committed/{marker}", folder)

    def _markers(self) -> list[str]:
        return [m for m in store.child_files(self.spark, f"{self.root}/_committed") if m.startswith("batch")]

    def folders(self) -> list[str]:
        """Folders of the committed batches, in batch order."""
        return [store.read_text(self.spark, f"{self.root}/_committed/{m}") for m in self._markers()]

    def read(self, name: str, schema: T.StructType) -> DataFrame:
        """The union of output ``name`` over all committed batches (empty if none)."""
        paths = [f"{f}/{name}" for f in self.folders()]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def latest(self) -> str | None:
        """Folder of the newest committed batch."""
        markers = self._markers()
        return store.read_text(self.spark, f"{self.root}/_committed/{markers[-1]}") if markers else None
