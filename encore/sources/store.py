"""Folder conventions for tables that are appended to or replaced while others read them.

Nothing here deletes or overwrites: every write goes to a fresh folder, and readers only
see folders that are complete.

* An **appendable table** is a folder of load folders, ``<table>/load-<stamp>-<id>/``.
  Spark's file committer writes ``_SUCCESS`` into a load folder only after every data file
  is in place, so a load that stopped part-way has no marker and is never read.  A reader
  sees the union of committed loads.  A ``full-<stamp>-<id>/`` folder holds the whole
  table anew: once committed, readers leave out everything loaded before it.
* A **versioned root** holds complete versions side by side, ``<root>/v-<stamp>-<id>/``.
  Once every table of a version is written, a marker ``<root>/_committed/v-...`` is
  created; readers resolve the newest committed version.  The old version stays readable
  until then, and afterwards too.

File-system calls go through Hadoop's ``FileSystem``, so the same code works on HDFS,
object stores and local disks.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _path(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists."""
    fs, p = _path(spark, path)
    return bool(fs.exists(p))


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty if it does not exist), sorted."""
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def child_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files directly under ``path`` (empty if it does not exist), sorted."""
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isFile())


def input_bytes(df: DataFrame) -> int:
    """Total size of the files that ``df`` is read from (0 for rows that come from no file)."""
    spark, total = df.sparkSession, 0
    for name in df.inputFiles():
        p = spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(name))
        total += p.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(p).getLen()
    return total


def touch(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small marker file; fails if it already exists (markers are never replaced)."""
    fs, p = _path(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """The text of a small file, such as a marker."""
    fs, p = _path(spark, path)
    stream = fs.open(p)
    try:
        reader = spark._jvm.java.io.BufferedReader(spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def stamp() -> str:
    """A sortable, unique folder suffix: UTC time to the microsecond plus a random id."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that need scratch or output space and were given no path use a fresh folder
    under it, which every executor can reach.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the work root for one run of one job."""
    return f"{work_root(spark)}/encore/{purpose}-{stamp()}"


def materialize(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Write ``df`` once to a fresh folder under the work root and read it back.

    This cuts the lineage like ``checkpoint()`` but computes the data only once, and the
    copy lives in the shared folder, so it survives the loss of any executor.
    """
    spark = df.sparkSession
    folder = fresh_folder(spark, purpose)
    df.write.mode("errorifexists").parquet(folder)
    return spark.read.parquet(folder)


def together(*steps: Callable[[], Any]) -> list:
    """Run steps that do not depend on each other at the same time; return their results in order.

    Many small Spark jobs leave most cores idle when they run one after another.  The
    first error is raised once every step has ended.
    """
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        return [running.result() for running in [pool.submit(inheritable_thread_target(step)) for step in steps]]


# ---------------------------------------------------------------- appendable tables


def committed_loads(spark: SparkSession, table_path: str) -> list[str]:
    """Load folders that make up a table, oldest first: the newest full one and those after it.

    Folders that did not finish writing (without ``_SUCCESS``) do not count.
    """
    loads = [d for d in child_dirs(spark, table_path) if d.startswith(("load-", "full-"))]
    loads = [d for d in sorted(loads, key=lambda d: d[5:]) if exists(spark, f"{table_path}/{d}/_SUCCESS")]
    newest = max((i for i, d in enumerate(loads) if d.startswith("full-")), default=0)
    return [f"{table_path}/{d}" for d in loads[newest:]]


def read_appendable(spark: SparkSession, table_path: str, schema: T.StructType) -> DataFrame:
    """Every committed row of an appendable table; an absent table reads as empty.

    The folder listing happens now, so call this again before each load: a DataFrame
    made earlier does not see loads committed after it.
    """
    loads = committed_loads(spark, table_path)
    if not loads:
        # The filter tells Spark that there are no rows, so joins with them cost nothing.
        return spark.createDataFrame([], schema).where(F.lit(False))
    return spark.read.schema(schema).parquet(*loads)


def append_load(df: DataFrame, table_path: str, full: bool = False) -> int:
    """Write ``df`` as a new load folder of the table and return the rows written.

    A ``full`` load takes the place of all earlier ones, at the moment it is complete.

    The count is observed while writing, so the data is computed once.  A batch with no
    rows still commits an (empty) load, which keeps the table readable.
    """
    obs = Observation()
    folder = f"{table_path}/{'full' if full else 'load'}-{stamp()}"
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(folder)
    return int(obs.get["rows"])


# ---------------------------------------------------------------- versioned roots


def new_version(root: str) -> tuple[str, str]:
    """A new version name and its folder under ``root``."""
    name = f"v-{stamp()}"
    return name, f"{root.rstrip('/')}/{name}"


def commit_version(spark: SparkSession, root: str, name: str) -> None:
    """Make version ``name`` the one readers resolve; call only once it is complete."""
    touch(spark, f"{root.rstrip('/')}/_committed/{name}", name)


def current_version(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest committed version under ``root``, or None."""
    names = [n for n in child_files(spark, f"{root.rstrip('/')}/_committed") if n.startswith("v-")]
    return f"{root.rstrip('/')}/{names[-1]}" if names else None


def write_counted(df: DataFrame, writer_target: str, fmt: str = "parquet", **options) -> int:
    """Write ``df`` to a new folder in ``fmt`` and return the rows written."""
    obs = Observation()
    w = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").format(fmt)
    for k, v in options.items():
        w = w.option(k, v)
    w.save(writer_target)
    return int(obs.get["rows"])
