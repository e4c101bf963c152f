"""Building, resuming, extending and rebuilding the stored warehouse.

A warehouse root holds one appendable table per warehouse table
(``<root>/<table>/load-*/``, see ``encore.sources.store``).  Every load is insert-only:
the built rows whose load key (NULL-safe) is already stored are dropped, the rest are
appended as a new load folder.  Because a load folder is only read once Spark has
committed it, a build that stops part-way leaves nothing half-visible, and running the
build again finishes it: committed tables gain nothing, the rest are loaded.

Progress is recorded per run under ``<root>/_runs/<run>/``: a marker per finished table
and a final ``_complete`` marker, so a restart resumes from the first unfinished table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.dimensions import DEFAULT_AS_OF
from encore.operators.loads import load_new_rows
from encore.plans.star import WAREHOUSE_TABLES, Star
from encore.schemas import LOAD_KEYS, WAREHOUSE
from encore.sources import store
from encore.sources.tables import SourceTables

# Facts are sorted by day within each file so Parquet statistics let readers skip
# row groups of other days.
SORT_WITHIN_FILES = {"fact_play": ["dateid"], "fact_subscription": ["dateid"]}


def read_warehouse(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Every committed row of every warehouse table under ``root``."""
    return {t: store.read_appendable(spark, f"{root}/{t}", WAREHOUSE[t]) for t in WAREHOUSE_TABLES}


def stored_origin(spark: SparkSession, root: str):
    """The day with ``dateid`` 1 in the stored calendar, or None for a new warehouse."""
    cal = store.read_appendable(spark, f"{root}/dim_time", WAREHOUSE["dim_time"])
    row = cal.select(F.date_sub("date", F.col("dateid") - 1).alias("origin")).limit(1).collect()
    return row[0]["origin"] if row else None


def load_table(spark: SparkSession, star: Star, root: str, table: str) -> int:
    """Append the built rows of one table whose load key is not stored yet; return the count.

    The stored table is listed again for this load, so loads committed by an earlier
    (possibly interrupted) run are taken into account.
    """
    path = f"{root}/{table}"
    stored = store.read_appendable(spark, path, WAREHOUSE[table])
    built = star[table].select(*WAREHOUSE[table].fieldNames())
    new = load_new_rows(built, stored, LOAD_KEYS[table])
    if table in SORT_WITHIN_FILES:
        new = new.sortWithinPartitions(*SORT_WITHIN_FILES[table])
    return store.append_load(new, path)


def _run_dir(root: str, run: str) -> str:
    return f"{root}/_runs/{run}"


def unfinished_run(spark: SparkSession, root: str) -> str | None:
    """The newest build run under ``root``, if it has no ``_complete`` marker.

    An older run that stopped says nothing any more: its tables may have been loaded from
    other inputs than those of the runs after it.
    """
    newest = store.child_dirs(spark, f"{root}/_runs")[-1:]
    return next((run for run in newest if not store.exists(spark, f"{_run_dir(root, run)}/_complete")), None)


def load_warehouse(spark: SparkSession, star: Star, root: str, run: str | None = None) -> list[tuple[str, int]]:
    """Load every warehouse table in order, recording progress; resume ``run`` if given."""
    run = run or f"run-{store.stamp()}"
    # Inputs shared by several tables (the calendar, the user versions) are computed once.
    star.dim_time = store.materialize(star.dim_time, "calendar")
    star.dim_user_history = store.materialize(star.dim_user_history, "user-versions")
    done_dir = _run_dir(root, run)
    if not store.exists(spark, done_dir):
        store.touch(spark, f"{done_dir}/_started", run)
    results = []
    for table in WAREHOUSE_TABLES:
        marker = f"{done_dir}/{table}"
        if store.exists(spark, marker):
            results.append((table, int(store.read_text(spark, marker) or 0)))
            continue
        n = load_table(spark, star, root, table)
        store.touch(spark, marker, str(n))
        results.append((table, n))
    store.touch(spark, f"{done_dir}/_complete", run)
    return results


def star_for(spark: SparkSession, root: str, sources: SourceTables, as_of) -> Star:
    """The star of ``sources``, with the calendar origin of the warehouse at ``root``."""
    return Star(spark, None, as_of, sources=sources, origin=stored_origin(spark, root))


def build_warehouse_into(spark: SparkSession, sources: SourceTables, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Insert-only load of all ten tables built from ``sources`` into the warehouse at ``root``."""
    star = star_for(spark, root, sources, as_of)
    rows = load_warehouse(spark, star, root)
    return spark.createDataFrame(rows, "table_name string, rows_inserted long")


def build_warehouse(spark: SparkSession, folder: str, root: str | None = None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Build the star schema from the tables of ``folder`` into ``root`` (default: a new
    folder under the work root) and return (table_name, rows_inserted)."""
    root = root or store.fresh_folder(spark, "warehouse")
    return build_warehouse_into(spark, SourceTables(spark, folder), root, as_of)


def resume_build_warehouse(spark: SparkSession, folder: str, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Finish an interrupted build at ``root`` and return (table_name, row_count) as stored.

    Tables the interrupted run finished are skipped; a load folder it left without a
    commit marker is never read; every other table is loaded insert-only, so nothing is
    lost or doubled however many times the build stops and restarts.
    """
    star = star_for(spark, root, SourceTables(spark, folder), as_of)
    load_warehouse(spark, star, root, unfinished_run(spark, root))
    stored = read_warehouse(spark, root)
    counts = [(t, stored[t].count()) for t in WAREHOUSE_TABLES]
    return spark.createDataFrame(counts, "table_name string, row_count long")


def rebuild_warehouse(spark: SparkSession, folder: str, base: str | None = None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Write a fresh warehouse as a new version under ``base`` and switch readers to it.

    The previous version stays readable until the new one is committed (and after).
    Returns (table_name, row_count) of the rows written.
    """
    base = base or store.fresh_folder(spark, "warehouses")
    name, root = store.new_version(base)
    rows = load_warehouse(spark, Star(spark, folder, as_of), root)
    store.commit_version(spark, base, name)
    return spark.createDataFrame(rows, "table_name string, row_count long")


def current_warehouse(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """The tables of the newest committed warehouse version under ``base``."""
    root = store.current_version(spark, base)
    if root is None:
        raise FileNotFoundError(f"no committed warehouse under {base}")
    return read_warehouse(spark, root)
