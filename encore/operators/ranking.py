"""Places of rows in a sorted table, without bringing any group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.sources import store

_ROW_BITS = 33  # of monotonically_increasing_id; the rest is the number of the partition


def numbered(df: DataFrame, name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2 and so on, in the order of the table's partitions.

    The rows are written once, so that their order is fixed.  Only one count per partition
    is brought together.
    """
    rows = store.materialize(df.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    rows = rows.withColumn("_part", F.shiftright("_row", _ROW_BITS))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    starts = sizes.select("_part", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_start"))
    place = F.col("_start") + F.col("_row").bitwiseAND((1 << _ROW_BITS) - 1)
    return rows.join(F.broadcast(starts), "_part").withColumn(name, place).drop("_part", "_row", "_start")


def ranked(df: DataFrame, keys: list[str], order: list[Column], name: str) -> DataFrame:
    """Add ``name``: the place of each row, from 1, among those with the same ``keys``.

    The result of ``row_number`` over a window, from a sort that spreads a large group over
    many tasks.  ``order`` must leave no ties, and keys must not be NULL.
    """
    rows = numbered(df.orderBy(*keys, *order), "_place")
    first = rows.groupBy(*keys).agg(F.min("_place").alias("_first"))
    return rows.join(first, keys).withColumn(name, F.col("_place") - F.col("_first") + 1).drop("_place", "_first")
