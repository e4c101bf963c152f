"""Typed access to a folder of source tables stored as ``<folder>/<name>.parquet``.

Every table is cast to its declared schema, so a source written with narrower or wider
types still yields the documented column types.  The casts are no-ops when the file
already matches, and filters and column pruning still reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.schemas import SOURCES


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns, in declared order, cast to the declared types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one source table from ``folder`` with its declared schema."""
    return conform(spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet"), SOURCES[name])


class SourceTables:
    """Lazy, cached readers for the tables of one folder: ``tables["plays"]``.

    ``given`` supplies DataFrames that stand in for some tables (a snapshot, a filtered
    feed); the rest are read from ``folder``.
    """

    def __init__(self, spark: SparkSession, folder: str | None, given: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = dict(given or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]


def empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """An empty DataFrame of ``schema``."""
    return spark.createDataFrame([], schema)
