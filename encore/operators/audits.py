"""Integrity audits.  Parquet tables enforce no keys, so each audit returns offending rows.

An empty result means the checked rule holds.  Every audit is a union of per-table
aggregates or anti-joins; none collects data to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions import key_text, null_safe_semi_or_anti
from encore.schemas import LENGTH_LIMITS, PRIMARY_KEYS, REFERENCES


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def audit_primary_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, key_value, occurrences) for every NULL or repeated primary key.

    Counting per key is a partial aggregate, so a hot key is combined map-side.
    """
    parts = []
    for name, key in PRIMARY_KEYS.items():
        counts = tables[name].groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("occurrences"))
        parts.append(
            counts.where(F.col("key_value").isNull() | (F.col("occurrences") > 1)).select(
                F.lit(name).alias("table_name"), F.col("key_value").cast("long").alias("key_value"), "occurrences"
            )
        )
    return _union(parts)


def audit_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, row_key, missing_value) for every orphan reference.

    A NULL reference passes.  Each check is an anti-join of the child against the
    parent's key column; Spark broadcasts small parents and shuffles large ones.
    """
    parts = []
    for child, column, parent in REFERENCES:
        pk = PRIMARY_KEYS[parent]
        refs = tables[child].where(F.col(column).isNotNull()).select(
            F.col(PRIMARY_KEYS[child]).alias("row_key"), F.col(column).alias("missing_value")
        )
        keys = tables[parent].select(F.col(pk).alias("missing_value"))
        parts.append(
            refs.join(keys, "missing_value", "left_anti").select(
                F.lit(child).alias("table_name"), F.lit(column).alias("column_name"),
                F.col("row_key").cast("long"), F.col("missing_value").cast("long"),
            )
        )
    return _union(parts)


def audit_column_limits(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, row_key, length) for every string over its column's limit.

    Length counts Unicode code points, spaces included; NULLs pass.
    """
    parts = []
    for table, column, limit in LENGTH_LIMITS:
        df = tables[table]
        parts.append(
            df.where(F.length(column) > limit).select(
                F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                F.col(PRIMARY_KEYS[table]).cast("long").alias("row_key"),
                F.length(column).cast("int").alias("length"),
            )
        )
    return _union(parts)


# Unique keys of the warehouse dimensions; a NULL is allowed only in the listed columns.
WAREHOUSE_UNIQUE_KEYS: list[tuple[str, list[str], list[str]]] = [
    ("dim_user_history", ["userid", "startdate"], ["startdate"]),
    ("dim_artist", ["artistid"], []),
    ("dim_album", ["albumid"], []),
    ("dim_track", ["trackid"], []),
    ("dim_time", ["dateid"], []),
]

# (child table, child key columns, parent table, parent key columns).
WAREHOUSE_REFERENCES: list[tuple[str, list[str], str, list[str]]] = [
    ("fact_streaming", ["trackid"], "dim_track", ["trackid"]),
    ("fact_play", ["trackid"], "dim_track", ["trackid"]),
    ("fact_subscription", ["userid", "startdate"], "dim_user_history", ["userid", "startdate"]),
    ("fact_subscription", ["dateid"], "dim_time", ["dateid"]),
    ("fact_play", ["dateid"], "dim_time", ["dateid"]),
]


def audit_warehouse_keys(warehouse: dict[str, DataFrame]) -> DataFrame:
    """(table_name, check_name, key_text) for NULL, repeated and dangling warehouse keys.

    ``key_text`` joins the key values with '|', a NULL written as empty.  Composite keys
    compare NULL-safely, as the insert-only loads do.
    """
    parts = []
    for table, keys, nullable in WAREHOUSE_UNIQUE_KEYS:
        df = warehouse[table]
        must = [k for k in keys if k not in nullable]
        null_cond = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in must])
        parts.append(
            df.where(null_cond).select(
                F.lit(table).alias("table_name"), F.lit("null_key").alias("check_name"), key_text(*keys).alias("key_text")
            )
        )
        repeated = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
        parts.append(
            repeated.select(
                F.lit(table).alias("table_name"), F.lit("repeated_key").alias("check_name"), key_text(*keys).alias("key_text")
            )
        )
    for child, ckeys, parent, pkeys in WAREHOUSE_REFERENCES:
        c = warehouse[child].select(*ckeys)
        p = warehouse[parent].select(*[F.col(pk).alias(ck) for pk, ck in zip(pkeys, ckeys)])
        if len(ckeys) > 1:
            orphans = null_safe_semi_or_anti(c, p, ckeys, "left_anti")
        else:
            orphans = c.join(p.distinct(), ckeys, "left_anti")
        parts.append(
            orphans.select(
                F.lit(child).alias("table_name"), F.lit("orphan").alias("check_name"), key_text(*ckeys).alias("key_text")
            )
        )
    return _union(parts).distinct()


# ---------------------------------------------------------------------------------------
# The same results stated in SQL for DuckDB, over the source tables registered as views
# under their names; the tests compare each Spark result with its statement.

AUDIT_PRIMARY_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST({k} AS BIGINT) AS key_value, COUNT(*) AS occurrences "
    f"FROM {t} GROUP BY {k} HAVING {k} IS NULL OR COUNT(*) > 1"
    for t, k in PRIMARY_KEYS.items()
)

AUDIT_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS table_name, '{col}' AS column_name, CAST({PRIMARY_KEYS[c]} AS BIGINT) AS row_key, "
    f"CAST({col} AS BIGINT) AS missing_value FROM {c} "
    f"WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {PRIMARY_KEYS[p]} FROM {p} WHERE {PRIMARY_KEYS[p]} IS NOT NULL)"
    for c, col, p in REFERENCES
)

AUDIT_COLUMN_LIMITS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{col}' AS column_name, CAST({PRIMARY_KEYS[t]} AS BIGINT) AS row_key, "
    f"CAST(length({col}) AS INTEGER) AS length FROM {t} WHERE length({col}) > {n}"
    for t, col, n in LENGTH_LIMITS
)
