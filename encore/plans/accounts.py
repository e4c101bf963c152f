"""Merges duplicate listener accounts over a folder of source tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.accounts import NAMING, duplicate_accounts, rename_accounts
from encore.sources import store
from encore.sources.tables import SourceTables


def merge_duplicate_accounts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write listeners without the merged accounts, and the tables that name them with the kept ones.

    All tables go to one new version under ``out`` (by default a fresh folder), which readers
    see once it is complete.  Returns userid, merged_into and rows_moved of every merged account.
    """
    src, root = SourceTables(spark, folder), out or store.fresh_folder(spark, "merged-accounts")
    name, target = store.new_version(root)
    merged = store.materialize(duplicate_accounts(src["listeners"]), "duplicate-accounts")
    src["listeners"].join(merged, "userid", "left_anti").select(src["listeners"].columns).write.mode("errorifexists").parquet(f"{target}/listeners.parquet")
    for table, column in NAMING.items():
        rename_accounts(src[table], column, merged).write.mode("errorifexists").parquet(f"{target}/{table}.parquet")
    store.commit_version(spark, root, name)
    # Rows are counted per account before the tables are brought together.
    counts = [src[table].groupBy(F.col(column).alias("userid")).agg(F.count(F.lit(1)).alias("n")) for table, column in NAMING.items()]
    moved = reduce(DataFrame.unionByName, counts).join(merged, "userid", "left_semi").groupBy("userid").agg(F.sum("n").alias("n"))
    return merged.join(moved, "userid", "left").select("userid", "merged_into", F.coalesce("n", F.lit(0)).cast("long").alias("rows_moved"))
