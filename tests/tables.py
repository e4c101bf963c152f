"""Small hand-made source folders for tests."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import types as T

from encore.schemas import SOURCES


def arrow_type(t: T.DataType) -> pa.DataType:
    if isinstance(t, T.LongType):
        return pa.int64()
    if isinstance(t, T.IntegerType):
        return pa.int32()
    if isinstance(t, T.StringType):
        return pa.string()
    if isinstance(t, T.DateType):
        return pa.date32()
    if isinstance(t, T.DecimalType):
        return pa.decimal128(t.precision, t.scale)
    if isinstance(t, T.TimestampType):
        return pa.timestamp("us", tz="UTC")
    raise TypeError(t)


def make_folder(tables: dict[str, list[dict]], base: str | None = None) -> str:
    """Write every source table (empty unless given) as ``<name>.parquet`` in a new folder."""
    folder = tempfile.mkdtemp(prefix="encore-folder-", dir=base)
    for name, schema in SOURCES.items():
        arrow = pa.schema([pa.field(f.name, arrow_type(f.dataType)) for f in schema.fields])
        rows = tables.get(name, [])
        cols = {f.name: [r.get(f.name) for r in rows] for f in schema.fields}
        pq.write_table(pa.table(cols, schema=arrow), os.path.join(folder, f"{name}.parquet"))
    return folder
