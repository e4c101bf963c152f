"""Key comparison helpers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_safe_semi_or_anti(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    """``left_semi`` or ``left_anti`` join on ``keys`` where NULL key parts match each other.

    The right side's keys are renamed first, so the condition stays unambiguous even when
    both sides descend from the same table.  NULL-safe equality is still an equi-join key
    for Spark, so the join hashes or sorts on the keys.
    """
    r = right.select([F.col(k).alias(f"_right_{k}") for k in keys]).distinct()
    cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_right_{k}")) for k in keys])
    return left.join(r, cond, how)


def key_text(*cols: str) -> Column:
    """Key values joined by '|', each NULL written as an empty string."""
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])
