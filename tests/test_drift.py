"""Stale dimension rows are found, repaired, and gone on the next run."""

import datetime as dt

from pyspark.sql import functions as F

from encore.operators import drift
from encore.plans import drift as plans
from encore.plans import warehouse
from encore.plans.star import Star
from encore.schemas import WAREHOUSE
from encore.sources import store
from encore.sources.tables import SourceTables
from tests.conftest import rows_of_spark


def test_every_kind_of_difference(spark):
    columns = "id long, a string, b string, d date"
    day = dt.date(2024, 1, 1)
    old = [(1, "x", None, day), (2, None, "x", day), (3, "é", "", None), (4, "x", "x", day), (-5, "x", "x", day), (9000, "x", "x", day)]
    new = [(1, "x", None, day), (2, "x", None, day), (3, "é", "", None), (4, "x ", "x", day), (9000, "x", "x", day), (9001, None, None, None)]
    found = drift.differences(spark.createDataFrame(old, columns), spark.createDataFrame(new, columns), "id")
    assert sorted(map(tuple, found.collect())) == [(-5, "surplus"), (2, "changed"), (3, "changed"), (4, "changed"), (9001, "missing")]


def test_repair_leaves_current_dimensions(spark, odd, tmp_path):
    root, src = str(tmp_path / "warehouse"), SourceTables(spark, odd)
    for table in plans.REPAIRED:
        warehouse.load_table(spark, Star(spark, odd), root, table)
    # Made-up edits: renamed artists, deleted albums and one new album.
    artists = src["artists"].withColumn("name", F.when(F.col("artistid") % 10 == 0, F.concat("name", F.lit(" "))).otherwise(F.col("name")))
    added = src["albums"].limit(1).withColumn("albumid", F.lit(10**9).cast("long"))
    albums = src["albums"].where("albumid % 7 != 0").unionByName(added)
    edited = SourceTables(spark, odd, {"artists": artists, "albums": albums})

    def stored(table):
        return store.read_appendable(spark, f"{root}/{table}", WAREHOUSE[table])

    want = set()
    for table, key in plans.REPAIRED.items():
        before = {r[key]: r for r in stored(table).collect()}
        after = {r[key]: r for r in Star(spark, None, sources=edited)[table].select(*WAREHOUSE[table].fieldNames()).collect()}
        want |= {(table, k, "surplus" if k not in after else "missing" if k not in before else "changed")
                 for k in before.keys() | after.keys() if before.get(k) != after.get(k)}
    assert {change for _, _, change in want} == {"surplus", "missing", "changed"}
    assert rows_of_spark(plans.repair_stale_dimensions(spark, root, edited)) == sorted(want, key=repr)
    for table in plans.REPAIRED:
        assert rows_of_spark(stored(table)) == rows_of_spark(Star(spark, None, sources=edited)[table].select(*WAREHOUSE[table].fieldNames()))
    assert plans.repair_stale_dimensions(spark, root, edited).isEmpty()


def test_a_full_load_counts_once_it_is_complete(spark, tmp_path):
    path = str(tmp_path / "table")
    schema = spark.range(1).schema
    store.append_load(spark.range(3), path)
    unfinished = spark.range(50).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    unfinished.parquet(f"{path}/full-{store.stamp()}")
    assert store.read_appendable(spark, path, schema).count() == 3
    store.append_load(spark.range(10), path, full=True)
    store.append_load(spark.range(2), path)
    assert store.read_appendable(spark, path, schema).count() == 12
