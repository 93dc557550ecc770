"""Date and time column expressions.

Trip datetimes are local wall-clock times without a zone, so they parse to
``TIMESTAMP_NTZ``: the hour of day never shifts with the session time zone or
a daylight-saving change.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cabcorpus.functions.columns import as_column

# The one accepted datetime layout: yyyy-MM-dd HH:mm:ss, nothing around it.
# ``\z`` is the absolute end: ``$`` would also accept a trailing line break.
STRICT_DATETIME_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def parse_strict_datetime(col: str | Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` to TIMESTAMP_NTZ; anything else is NULL.

    The regular expression enforces the exact layout (no ``T``, padding, date
    only ...); ``try_cast`` then rejects impossible dates and times such as
    February 30, month 13 or hour 24 without raising.
    """
    c = as_column(col)
    ts = c.try_cast("timestamp_ntz")
    return F.when(c.rlike(STRICT_DATETIME_REGEX) & (F.year(ts) >= 1), ts)


def hour_of_day(ts: str | Column) -> Column:
    """Hour 0..23 of a timestamp."""
    return F.hour(as_column(ts))


def duration_minutes(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end`` divided by 60, fraction kept.

    On TIMESTAMP_NTZ values the difference is taken on the wall clock, so no
    session time zone (or its clock changes) can shift it.
    """
    return F.timestamp_diff("SECOND", as_column(start), as_column(end)) / F.lit(60.0)
