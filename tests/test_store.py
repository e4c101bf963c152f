"""Appendable tables show committed loads only; versioned roots switch on commit."""

import os
import threading

from pyspark.sql import functions as F

from encore.plans import warehouse
from encore.sources import store
from encore.streaming.sinks import BatchFolders

SCHEMA = "id long, name string"


def test_uncommitted_loads_are_invisible(spark, scratch):
    table = os.path.join(scratch, "appendable")
    first = spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA)
    assert store.append_load(first, table) == 2
    # a load that stopped before its commit: data files but no _SUCCESS marker
    spark.createDataFrame([(3, "c")], SCHEMA).write.parquet(f"{table}/load-stopped")
    os.remove(f"{table}/load-stopped/_SUCCESS")
    schema = first.schema
    assert sorted(r["id"] for r in store.read_appendable(spark, table, schema).collect()) == [1, 2]
    assert store.append_load(spark.createDataFrame([(4, "d")], SCHEMA), table) == 1
    assert sorted(r["id"] for r in store.read_appendable(spark, table, schema).collect()) == [1, 2, 4]
    assert store.read_appendable(spark, os.path.join(scratch, "absent"), schema).count() == 0


def test_versions_switch_only_on_commit(spark, scratch):
    root = os.path.join(scratch, "versioned")
    assert store.current_version(spark, root) is None
    name, folder = store.new_version(root)
    spark.range(3).write.parquet(folder)
    assert store.current_version(spark, root) is None
    store.commit_version(spark, root, name)
    assert store.current_version(spark, root) == folder
    name2, folder2 = store.new_version(root)
    spark.range(5).write.parquet(folder2)
    assert store.current_version(spark, root) == folder
    store.commit_version(spark, root, name2)
    assert spark.read.parquet(store.current_version(spark, root)).count() == 5
    assert spark.read.parquet(folder).count() == 3  # the old version stays readable


def test_batch_folders_skip_replayed_batches(spark, scratch):
    sink = BatchFolders(spark, os.path.join(scratch, "batches"))
    sink.write(0, {"rows": spark.range(2).withColumn("b", F.lit(0))})
    sink.write(0, {"rows": spark.range(7).withColumn("b", F.lit(0))})  # a replay changes nothing
    sink.write(1, {"rows": spark.range(3).withColumn("b", F.lit(1))})
    got = sink.read("rows", spark.range(0).withColumn("b", F.lit(0)).schema)
    assert got.count() == 5


def test_outputs_of_a_batch_are_written_at_the_same_time(spark, scratch):
    both_begun = threading.Barrier(2, timeout=20)

    class Output:
        """Stands in for a DataFrame whose writing ends only once the other one's has begun."""

        write = property(lambda self: self)

        def mode(self, _):
            return self

        def parquet(self, _):
            both_begun.wait()

    sink = BatchFolders(spark, os.path.join(scratch, "joint-batches"))
    sink.write(0, {"first": Output(), "second": Output()})
    assert sink.committed(0)


def test_only_the_newest_run_is_resumed(spark, tmp_path):
    root = str(tmp_path / "warehouse")
    assert warehouse.unfinished_run(spark, root) is None
    store.touch(spark, f"{root}/_runs/run-1/_started")
    assert warehouse.unfinished_run(spark, root) == "run-1"
    store.touch(spark, f"{root}/_runs/run-2/_started")
    store.touch(spark, f"{root}/_runs/run-2/_complete")
    assert warehouse.unfinished_run(spark, root) is None
