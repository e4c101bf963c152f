"""Parsing of track lengths stored as text.

Accepted forms are ``HH:MM:SS`` and ``1900-01-01 HH:MM:SS`` (the date prefix is what a
spreadsheet adds to a time of day), with exactly two digits per part, hours 00-23 and
minutes and seconds 00-59.  Anything else yields NULL; the row itself is kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted duration text: optional spreadsheet date prefix, then a 24-hour clock time.
DURATION_PATTERN = r"^(1900-01-01 )?([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])$"


def _valid(text: Column) -> Column:
    # rlike's '$' would also accept a trailing newline, so require the exact length too.
    return text.rlike(DURATION_PATTERN) & F.length(text).isin(8, 19)


def duration_seconds(text: Column) -> Column:
    """Whole seconds of a duration text, or NULL when it is not an accepted form."""
    clock = F.substring(text, -8, 8)
    h = F.substring(clock, 1, 2).cast("long")
    m = F.substring(clock, 4, 2).cast("long")
    s = F.substring(clock, 7, 2).cast("long")
    return F.when(_valid(text), h * 3600 + m * 60 + s)


def parse_duration(text: Column) -> Column:
    """The duration as an ``INTERVAL DAY TO SECOND``, or NULL when it is not an accepted form."""
    clock = F.substring(text, -8, 8)
    return F.when(
        _valid(text),
        F.make_dt_interval(
            F.lit(0),
            F.substring(clock, 1, 2).cast("int"),
            F.substring(clock, 4, 2).cast("int"),
            F.substring(clock, 7, 2).cast("decimal(18,6)"),
        ),
    )
