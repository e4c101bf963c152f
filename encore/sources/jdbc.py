"""Operational tables over JDBC, for sources that live in a relational database.

Reads are split into ``partitions`` range queries on a numeric key, so executors pull
disjoint slices in parallel instead of one connection reading the whole table.  The
bounds only shape the slices; rows outside them are still read, by the first and last
slice.  Writes append through ``partitions`` connections.  Connection properties
(user, password, driver) come from the caller, never from this package.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.schemas import PRIMARY_KEYS, SOURCES
from encore.sources.tables import conform


def key_bounds(spark: SparkSession, url: str, table: str, key: str, properties: dict[str, str]) -> tuple[int, int]:
    """Least and greatest key, computed by the database (one row comes back)."""
    query = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties).first()
    return int(row["lo"] or 0), int(row["hi"] or 0)


def read_table_jdbc(
    spark: SparkSession, url: str, name: str, properties: dict[str, str],
    db_table: str | None = None, partitions: int = 64,
) -> DataFrame:
    """Read operational table ``name`` (stored as ``db_table``) with its declared schema."""
    db_table = db_table or name
    key = PRIMARY_KEYS.get(name)
    if key is None:
        df = spark.read.jdbc(url, db_table, properties=properties)
    else:
        lo, hi = key_bounds(spark, url, db_table, key, properties)
        df = spark.read.jdbc(
            url, db_table, column=key, lowerBound=lo, upperBound=max(hi, lo + 1),
            numPartitions=partitions, properties=properties,
        )
    lower = df.select([F.col(c).alias(c.lower()) for c in df.columns])
    return conform(lower, SOURCES[name])


def append_table_jdbc(df: DataFrame, url: str, db_table: str, properties: dict[str, str], partitions: int = 16) -> None:
    """Append rows to a database table through at most ``partitions`` connections."""
    df.coalesce(partitions).write.mode("append").jdbc(url, db_table, properties=properties)
