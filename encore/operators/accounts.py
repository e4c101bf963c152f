"""Listener accounts that share an email address, and the rows that name them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NAMING = {
    "playlists": "userid", "track_likes": "userid", "payments": "user_id", "plays": "userid",
    "subscriptions": "user_id", "saved_tracks": "userid", "change_requests": "user_id",
}


def duplicate_accounts(listeners: DataFrame) -> DataFrame:
    """``userid`` of every account to merge away, and ``merged_into``, the smallest userid with its email.

    Emails are compared in lower case without surrounding spaces.  Accounts whose email is
    NULL or blank stay alone.
    """
    keyed = listeners.select("userid", F.trim(F.lower("email")).alias("address")).where("address != ''")
    kept = keyed.groupBy("address").agg(F.min("userid").alias("merged_into"), F.max("userid").alias("last")).where("merged_into < last")
    return keyed.join(kept, "address").where("userid != merged_into").select("userid", "merged_into")


def rename_accounts(rows: DataFrame, column: str, merged: DataFrame) -> DataFrame:
    """The rows with the kept account in ``column`` where it named a merged one; all else as it was."""
    names = merged.select(F.col("userid").alias("_merged"), F.col("merged_into").alias("_kept"))
    named = rows.join(names, F.col(column) == F.col("_merged"), "left")
    return named.withColumn(column, F.coalesce("_kept", column)).select(rows.columns)


# The result of a merge stated in SQL for DuckDB, over the source tables registered as views
# under their names; the tests compare the Spark result with it.

_NAMED = " UNION ALL ".join(f"SELECT {column} AS userid FROM {table}" for table, column in NAMING.items())

MERGED_ACCOUNTS_SQL = f"""
WITH k AS (SELECT userid, min(userid) OVER (PARTITION BY trim(lower(email))) AS merged_into
           FROM listeners WHERE trim(email) <> ''),
n AS (SELECT userid, COUNT(*) AS n FROM ({_NAMED}) GROUP BY userid)
SELECT k.userid, merged_into, coalesce(n, 0) AS rows_moved FROM k LEFT JOIN n USING (userid) WHERE k.userid <> merged_into
"""
