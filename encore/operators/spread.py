"""Dealing rows out over as many tasks as their size asks for.

Adaptive execution merges the partitions of a shuffle until there are about as many as
cores, so what a task aggregates or sorts grows with the tables.  A number of partitions
that follows the size of the files keeps a task's share, and its memory, the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from encore.sources.store import input_bytes

SHARE_BYTES = 4 << 20  # of the files read, for each task


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` with the rows of equal ``keys`` together, and a bounded share of its files in each partition.

    Aggregations, joins and windows on these keys need no further shuffle.  Rows of small
    files stay where they are.
    """
    shares = input_bytes(df) // SHARE_BYTES
    if shares < 2:
        return df
    return df.repartition(max(shares, df.sparkSession.sparkContext.defaultParallelism), *keys)
