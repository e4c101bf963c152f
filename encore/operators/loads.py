"""Insert-only loads and typing of staged rows.

Loads never update a stored row: they return the incoming rows whose key is new, and
the caller appends them.  Keys are compared with an anti-join, which Spark plans as a
broadcast when the stored side is small and as a shuffled join otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.functions import null_safe_semi_or_anti


def insert_missing(staged: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Staged rows whose primary key does not occur in ``target``, columns unchanged."""
    return staged.join(target.select(key), key, "left_anti")


def load_new_rows(incoming: DataFrame, stored: DataFrame, keys: list[str]) -> DataFrame:
    """Incoming rows whose key has no match in ``stored``; NULL key parts match each other.

    Only the key decides, and only the incoming columns are returned.  The NULL-safe
    equality is still an equi-join condition, so Spark hashes or sorts on the keys.
    """
    return null_safe_semi_or_anti(incoming, stored, keys, "left_anti")


def typed(text: Column, to: T.DataType) -> Column:
    """The value that a text stands for, or NULL if the type cannot hold it exactly."""
    if isinstance(to, T.StringType):
        return text
    if isinstance(to, T.DateType):
        return F.try_to_date(text, "yyyy-MM-dd")
    value = text.try_cast(to)
    if isinstance(to, T.DecimalType):
        # A cast rounds further decimals away.  The widest type that holds the same whole
        # digits shows whether there were any, in plain and in exponent form.
        exact = text.try_cast(T.DecimalType(38, 38 - to.precision + to.scale))
        lost = (exact == 0) & text.rlike("^[^eE]*[1-9]")
        return F.when((exact == value) & ~lost, value)
    return value


def conform_schema(staged: DataFrame, schema: T.StructType, what: str = "staged rows") -> DataFrame:
    """Give text columns the declared names, order and types; fail on any bad value.

    A non-NULL text that does not convert (or a decimal that does not fit its precision)
    raises inside the task that meets it, so the whole job fails without a second pass
    over the data to look for bad values.
    """
    out = []
    for f in schema.fields:
        text = F.col(f.name)
        value = typed(text, f.dataType)
        bad = text.isNotNull() & value.isNull()
        message = F.concat(F.lit(f"{what}: column {f.name} cannot hold value "), text)
        out.append(F.when(bad, F.raise_error(message)).otherwise(value).cast(f.dataType).alias(f.name))
    return staged.select(out)
