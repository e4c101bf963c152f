"""CSV export of the operational tables and the validated, insert-only CSV ingest.

The operational store is a folder of appendable tables (``encore.sources.store``):
``<store>/<table>/load-*/``.  Each ingest appends one load per table that accepts new
rows, so a second run over the same files appends nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.operators.loads import insert_missing, typed
from encore.schemas import LENGTH_LIMITS, OPERATIONAL, PRIMARY_KEYS, REFERENCES
from encore.sources import csv, store
from encore.sources.tables import SourceTables, conform


def export_tables(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Write each table as a CSV folder of a new version under ``root`` and commit it.

    Earlier exports stay where they are; ``store.current_version(root)`` now resolves to
    this one.  Returns (table_name, rows_written), counted while writing.
    """
    name, folder = store.new_version(root)
    counts = []
    for table, df in tables.items():
        ordered = conform(df, OPERATIONAL[table])
        n = store.write_counted(ordered, f"{folder}/{table}", "csv", **csv.WRITE_OPTIONS)
        counts.append((table, n))
    store.commit_version(spark, root, name)
    return spark.createDataFrame(counts, "table_name string, rows_written long")


def export_tables_csv(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Export the nine operational tables of ``folder`` as headed CSV files."""
    src = SourceTables(spark, folder)
    root = out or store.fresh_folder(spark, "csv_export")
    return export_tables(spark, {t: src[t] for t in OPERATIONAL}, root)


def _problems(spark: SparkSession, table: str, staged: DataFrame, parents: dict[str, DataFrame], stored: DataFrame) -> DataFrame:
    """Offending rows of one staged table: (problem, record) for every rule a row breaks."""
    schema = OPERATIONAL[table]
    key = PRIMARY_KEYS[table]
    # The offending record as JSON, without secrets: a password never leaves its table.
    record = F.to_json(F.struct(*[F.col(c) for c in schema.fieldNames() if c != "password"]))
    parts = [staged.where(F.col("_bad_value").isNotNull()).select(F.col("_bad_value").alias("problem"), record.alias("record"))]
    parts.append(staged.where(F.col(key).isNull() & F.col("_bad_value").isNull()).select(F.lit(f"null key {key}").alias("problem"), record.alias("record")))
    dup = staged.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    parts.append(staged.join(dup.select(key), key, "left_semi").select(F.lit(f"repeated key {key}").alias("problem"), record.alias("record")))
    for t, column, limit in LENGTH_LIMITS:
        if t == table:
            parts.append(
                staged.where(F.length(column) > limit).select(
                    F.lit(f"{column} longer than {limit}").alias("problem"), record.alias("record")
                )
            )
    new_rows = insert_missing(staged.where(F.col(key).isNotNull()), stored, key)
    for child, column, parent in REFERENCES:
        if child == table:
            pk = PRIMARY_KEYS[parent]
            orphans = new_rows.where(F.col(column).isNotNull()).join(
                parents[parent].select(F.col(pk).alias(column)), column, "left_anti"
            )
            parts.append(orphans.select(F.lit(f"{column} has no {parent} row").alias("problem"), record.alias("record")))
    return reduce(lambda a, b: a.unionByName(b), parts)


def _stage(spark: SparkSession, path: str, table: str, scratch: str, without_plan: bool) -> tuple[DataFrame | None, int]:
    """Parse one CSV folder once into typed Parquet with a per-row ``_bad_value`` note.

    Returns the staged rows, or None when the header does not name the declared columns,
    and the number of data records.
    """
    schema = OPERATIONAL[table]
    given = T.StructType([f for f in schema.fields if not (without_plan and f.name == "subscription_plan_id")])
    right, records = csv.check_header(spark, path, given)
    if not right:
        return None, records
    raw = csv.read_text_fields(spark, path, given)
    notes = [F.when(F.col(csv.CORRUPT).isNotNull(), F.lit("wrong number of fields"))]
    typed_cols = []
    for f in schema.fields:
        text = F.col(f.name) if f.name in given.names else F.lit(None).cast("string")
        value = typed(text, f.dataType)
        notes.append(F.when(text.isNotNull() & value.isNull(), F.lit(f"{f.name} does not parse")))
        typed_cols.append(value.cast(f.dataType).alias(f.name))
    staged = raw.select(*typed_cols, F.coalesce(*notes).alias("_bad_value"))
    target = f"{scratch}/{table}"
    staged.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target), records


def ingest_all(spark: SparkSession, csv_root: str, store_root: str, payments_without_plan: bool = False) -> DataFrame:
    """Load the nine operational tables from ``csv_root/<table>`` into the store, parents first.

    A table loads nothing when its file has a wrong header, a record with the wrong
    number of fields, an unparsable value, a NULL or repeated key, a string over its
    limit, or a new row whose reference names no parent row (parents as stored after
    their own load); its offending rows are written under ``<store>/_rejected/``.
    ``payments_without_plan`` says that the payments file has no plan column, which then
    loads as NULL.  Otherwise rows whose key is already stored are skipped and the rest appended.  Any
    other read or write failure raises.  Returns (table_name, rows_read, rows_inserted,
    loaded).
    """
    scratch = store.fresh_folder(spark, "csv_stage")
    results = []
    for table in OPERATIONAL:
        path = f"{store_root}/{table}"
        stored = store.read_appendable(spark, path, OPERATIONAL[table])
        staged, records = _stage(spark, f"{csv_root}/{table}", table, scratch, payments_without_plan and table == "payments")
        if staged is None:
            results.append((table, records, 0, False))
            continue
        parents = {p: store.read_appendable(spark, f"{store_root}/{p}", OPERATIONAL[p]) for _, _, p in REFERENCES}
        problems = _problems(spark, table, staged, parents, stored)
        if problems.limit(1).count() > 0:
            problems.write.mode("errorifexists").parquet(f"{store_root}/_rejected/{table}-{store.stamp()}")
            results.append((table, records, 0, False))
            continue
        new_rows = insert_missing(staged.drop("_bad_value"), stored, PRIMARY_KEYS[table])
        inserted = store.append_load(new_rows, path)
        results.append((table, records, inserted, True))
    return spark.createDataFrame(results, "table_name string, rows_read long, rows_inserted long, loaded boolean")
