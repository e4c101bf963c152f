"""Headed CSV files: export of typed tables and strict, typed loading.

Conventions, chosen so that a written table reads back unchanged:

* fields holding the separator, a quote or a line break are quoted, and a quote inside
  quotes is doubled;
* NULL is an empty unquoted field and an empty string is ``""``;
* leading and trailing spaces are kept (Spark's writer trims them unless told not to);
* dates are ISO ``yyyy-MM-dd`` and decimals keep their scale.

Reading uses ``multiLine`` because a quoted field may span lines.  A multi-line file
cannot be split between tasks, so parallelism comes from the number of files: Spark
writes one file per partition, and an export of a large table is many files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.operators.loads import conform_schema

CORRUPT = "_corrupt_record"

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
}

# The NUL character stands for "no NULL token": only an unquoted empty field is NULL,
# while a quoted empty field stays an empty string.
READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "\u0000",
    "enforceSchema": "false",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "dateFormat": "yyyy-MM-dd",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headed CSV into a new folder ``path``."""
    df.write.mode("errorifexists").options(**WRITE_OPTIONS).csv(path)


def read_text_fields(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every record of the CSV files under ``path`` as text fields bound by position.

    The header must name the declared columns in order, or reading fails.  A record with
    too few or too many fields keeps its raw text in ``_corrupt_record``.
    """
    text = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
    text = text.add(T.StructField(CORRUPT, T.StringType(), True))
    return spark.read.schema(text).options(**READ_OPTIONS).csv(path)


def load_csv_table(spark: SparkSession, path: str, schema: T.StructType, what: str = "CSV load") -> DataFrame:
    """Typed rows of a headed CSV file; any wrong header, field count or value fails the
    job that reads it, so no partial result is ever returned."""
    raw = read_text_fields(spark, path, schema)
    bad_shape = F.col(CORRUPT).isNotNull()
    checked = raw.withColumn(
        CORRUPT,
        F.when(bad_shape, F.raise_error(F.lit(f"{what}: a record under {path} has the wrong number of fields"))),
    )
    return conform_schema(checked.where(F.col(CORRUPT).isNull()).drop(CORRUPT), schema, what)


def check_header(spark: SparkSession, path: str, schema: T.StructType) -> tuple[bool, int]:
    """Whether every file under ``path`` starts with the declared column names, in any case, and the number of data records."""
    text = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields]).add(CORRUPT, T.StringType())
    records = spark.read.schema(text).options(**READ_OPTIONS | {"header": "false"}).csv(path)
    named = F.col(CORRUPT).isNull()
    for name in schema.fieldNames():
        named &= F.lower(name).eqNullSafe(name.lower())
    # Reading names the columns used, so that Spark parses whole records.
    found = records.select(named.alias("named"), F.input_file_name().alias("file")).agg(
        F.count_if("named").alias("headers"), F.count_distinct("file").alias("files"), F.count(F.lit(1)).alias("records")
    ).first()
    return found["headers"] >= found["files"], found["records"] - found["files"]


def load_payments_without_plan(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Typed payments from a file in the layout that names no plan; the plan is NULL.

    ``schema`` is that of the full table.  A file with any other header is refused, the
    full layout included.
    """
    given = T.StructType([f for f in schema.fields if f.name != "subscription_plan_id"])
    right, _ = check_header(spark, path, given)
    if not right:
        raise ValueError(f"the header under {path} is not {', '.join(given.fieldNames())}")
    loaded = load_csv_table(spark, path, given, "payments without plan")
    plan = F.lit(None).cast(schema["subscription_plan_id"].dataType).alias("subscription_plan_id")
    return loaded.select(*(plan if f.name == "subscription_plan_id" else f.name for f in schema.fields))
