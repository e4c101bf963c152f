"""Tables of vectors: which of them can be used, and how to pack them for matrix products."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LARGEST = 1 << 18  # of a component; sums of products of larger ones, scaled to integers, may leave the range of a long


def usable(rows: DataFrame) -> DataFrame:
    """Rows whose ``embedding`` is not null, holds finite numbers only and has the most common length.

    Components of ``LARGEST`` or more in size count as not finite.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))  # NaN is larger than any number
    rows = rows.where(F.coalesce(finite & (F.size("embedding") > 0), F.lit(False)))
    common = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.where(F.size("embedding") == (common["size"] if common else 0))


def matrix(column: pa.Array) -> np.ndarray:
    """Lists of one length as the rows of a matrix of doubles."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1) if len(column) else values.reshape(0, 0)


def in_blocks(rows: DataFrame, most: int) -> tuple[DataFrame, int]:
    """Pack about ``most`` rows into one, and the number of partitions that hold the packed rows.

    Each column becomes an array of its values, lists one array of all their components.
    ``block`` is the number of the partition.
    """
    fields = [(f.name, getattr(f.dataType, "elementType", f.dataType)) for f in rows.schema.fields]

    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def block() -> pa.RecordBatch:
            columns = [c.combine_chunks() for c in pa.Table.from_batches(held).columns]
            columns = [c.flatten() if pa.types.is_list(c.type) else c for c in columns]
            arrays = [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in columns]
            return pa.RecordBatch.from_arrays(arrays, [name for name, _ in fields])

        for batch in batches:
            held.append(batch)
            size += len(batch)
            if size >= most:
                yield block()
                held, size = [], 0
        if size:
            yield block()

    n = max(1, -(-rows.count() // most))
    schema = ", ".join(f"`{name}` array<{kind.simpleString()}>" for name, kind in fields)
    return rows.repartition(n).mapInArrow(packed, schema).withColumn("block", F.spark_partition_id()), n


def met(rows: DataFrame, queries: DataFrame, most_rows: int, most_queries: int) -> DataFrame:
    """Every block of ``queries`` beside every block of ``rows``; their columns must differ in name.

    There is a copy of ``queries`` for each block of ``rows``.  Size estimates leave these
    copies out, so the join is told to merge: a broadcast would gather them all in one process.
    """
    rows, n = in_blocks(rows, most_rows)
    queries, _ = in_blocks(queries, most_queries)
    copies = queries.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    return rows.join(copies.hint("merge"), "block").drop("block")
