"""Rows of a stored table that no longer match the table as it would be built now.

Both tables are first summed up as one digest per range of ids, which moves a few bytes per
range instead of the rows.  Only rows of ranges whose digests differ are shuffled and
compared column by column, so a comparison that finds little costs little more than reading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

IDS_IN_RANGE = 4096

CHANGED = "changed"
MISSING = "missing"
SURPLUS = "surplus"


def _range_of(key: str) -> Column:
    return F.floor(F.col(key) / IDS_IN_RANGE).alias("id_range")


def range_digests(table: DataFrame, key: str) -> DataFrame:
    """``id_range``, and the number of rows with a 128-bit digest of them as ``digest``.

    Hashes pass over NULLs, so each column's NULL flag is hashed too.
    """
    values = [*table.columns, *(F.col(c).isNull() for c in table.columns)]
    hashed = table.select(_range_of(key), F.xxhash64(*values).alias("a"), F.xxhash64(F.lit(1), *values).alias("b"))
    return hashed.groupBy("id_range").agg(F.struct(F.count(F.lit(1)), F.bit_xor("a"), F.bit_xor("b")).alias("digest"))


def differences(stored: DataFrame, current: DataFrame, key: str) -> DataFrame:
    """``row_key`` and ``change`` of every id whose rows differ between two tables.

    The tables have the same columns, and ``key`` is unique and never NULL in each.  A row is
    'missing' if only ``current`` has it and 'surplus' if only ``stored`` has it.  NULL equals
    NULL, and texts are equal only if every character is.
    """
    old, new = range_digests(stored, key), range_digests(current, key).withColumnRenamed("digest", "new_digest")
    ranges = old.join(new, "id_range", "full_outer").where(~F.col("digest").eqNullSafe(F.col("new_digest"))).select("id_range")

    def suspects(table: DataFrame, name: str) -> DataFrame:
        rows = table.select(_range_of(key), F.col(key).alias("row_key"), F.struct(*current.columns).alias(name))
        return rows.join(ranges, "id_range", "left_semi").drop("id_range")

    pairs = suspects(stored, "old").join(suspects(current, "new"), "row_key", "full_outer")
    change = F.when(F.col("old").isNull(), MISSING).when(F.col("new").isNull(), SURPLUS).otherwise(CHANGED)
    return pairs.where(~F.col("old").eqNullSafe(F.col("new"))).select("row_key", change.alias("change"))
