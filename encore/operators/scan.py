"""Running aggregates per key that stay parallel when one key holds most of the rows.

A window ``partitionBy(key).orderBy(seq)`` puts every row of a key into one task.  For
keys that may be hot, ``running`` computes the same running sum, maximum or minimum in
two levels instead:

1. rows are cut into buckets of ``width`` consecutive ``seq`` values; a window per
   (key, bucket) gives the running value inside the bucket;
2. one total per (key, bucket) is aggregated, and a window per key over those totals
   (one row per bucket, so at most range / width rows) gives what all earlier buckets
   contribute;
3. a join on (key, bucket) adds the two.

Every task then sees at most ``width`` rows of one key, or one row per bucket.  The
result equals the one-level window for unique ``seq`` values per key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from encore.operators.spread import spread

DEFAULT_WIDTH = 1 << 20

_AGG = {"sum": F.sum, "max": F.max, "min": F.min}


def _combine(op: str, before: Column, inside: Column) -> Column:
    if op == "sum":
        return F.when(before.isNull() & inside.isNull(), F.lit(None)).otherwise(
            F.coalesce(before, F.lit(0)) + F.coalesce(inside, F.lit(0))
        )
    return F.greatest(before, inside) if op == "max" else F.least(before, inside)


@dataclass(frozen=True)
class Running:
    """``op`` (sum, max or min) of ``value`` over the rows of the same key before each row in
    sequence order (after it with ``following``), including the row itself when
    ``include_current``.  NULL values are skipped; no contributing value gives NULL."""

    value: Column
    op: str
    include_current: bool = True
    following: bool = False


def running_all(df: DataFrame, keys: list[str], seq: str, wanted: dict[str, Running], width: int = DEFAULT_WIDTH) -> DataFrame:
    """Add all ``wanted`` running values, by name, with one pass over the rows and one join."""
    staged = df.withColumn("_bucket", F.floor(F.col(seq) / F.lit(width)).cast("long"))
    staged = spread(staged.withColumns({f"_value_{out}": r.value for out, r in wanted.items()}), *keys, "_bucket")

    def upto(r: Running, order: str, *by: str, current: bool) -> WindowSpec:
        column = F.col(order).desc() if r.following else F.col(order).asc()
        return Window.partitionBy(*by).orderBy(column).rowsBetween(Window.unboundedPreceding, 0 if current else -1)

    inside = {
        f"_inside_{out}": _AGG[r.op](f"_value_{out}").over(upto(r, seq, *keys, "_bucket", current=r.include_current))
        for out, r in wanted.items()
    }
    totals = staged.groupBy(*keys, "_bucket").agg(*(_AGG[r.op](f"_value_{out}").alias(f"_total_{out}") for out, r in wanted.items()))
    totals = spread(totals, *keys)
    before = [_AGG[r.op](f"_total_{out}").over(upto(r, "_bucket", *keys, current=False)).alias(f"_before_{out}") for out, r in wanted.items()]
    joined = staged.withColumns(inside).join(totals.select(*keys, "_bucket", *before), [*keys, "_bucket"], "left")
    made = [_combine(r.op, F.col(f"_before_{out}"), F.col(f"_inside_{out}")).alias(out) for out, r in wanted.items()]
    return joined.select(*(c for c in df.columns if c not in wanted), *made)


def running(
    df: DataFrame,
    keys: list[str],
    seq: str,
    value: Column,
    op: str,
    out: str,
    include_current: bool = True,
    following: bool = False,
    width: int = DEFAULT_WIDTH,
) -> DataFrame:
    """Add one running value, ``out`` (see ``Running``)."""
    return running_all(df, keys, seq, {out: Running(value, op, include_current, following)}, width)
