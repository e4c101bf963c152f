"""Finding and repairing stored dimension rows that insert-only loads never refresh."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import drift
from encore.operators.dimensions import DEFAULT_AS_OF
from encore.plans.star import Star
from encore.schemas import WAREHOUSE
from encore.sources import store
from encore.sources.tables import SourceTables

REPAIRED = {"dim_user": "userid", "dim_artist": "artistid", "dim_album": "albumid", "dim_track": "trackid"}


def repair_stale_dimensions(spark: SparkSession, root: str, sources: SourceTables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Bring the dimensions of the warehouse at ``root`` up to date with ``sources``.

    Returns ``table_name``, ``row_key`` and ``change`` of every stored row that was changed,
    missing or surplus.  A dimension with differences gets one full load, which readers see
    only once it is complete; a repair that stops part-way leaves the other tables as they
    were, and the next run repairs them.
    """
    star = Star(spark, None, as_of, sources=sources)
    found = []
    for table, key in REPAIRED.items():
        path = f"{root}/{table}"
        current = store.materialize(star[table].select(*WAREHOUSE[table].fieldNames()), f"current-{table}")
        stale = drift.differences(store.read_appendable(spark, path, WAREHOUSE[table]), current, key)
        stale = store.materialize(stale.select(F.lit(table).alias("table_name"), "row_key", "change"), f"stale-{table}")
        if not stale.isEmpty():
            store.append_load(current, path, full=True)
        found.append(stale)
    return reduce(DataFrame.unionByName, found)
