"""Typing rules of a CSV listing row.

Every cell of a snapshot arrives as text.  A non-NULL cell must match its
format exactly or the row is bad:

- ``date``: ``yyyy-MM-dd`` and a real calendar date, read as DATE;
- ``time``: ``HH:mm:ss`` with hours 00-23 and minutes, seconds 00-59, kept as text;
- ``datetime``: ``yyyy-MM-ddTHH:mm:ssZ``, read as a UTC instant;
- ``latitude``, ``longitude``: optional sign, digits, optional point and digits,
  read as DOUBLE.

All other columns stay text, untouched.  The checks are regular expressions plus
``try_cast``, so typing never raises and stays inside codegen.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapmart.schemas import LISTING_COLUMNS

DATE_RE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIME_RE = r"\A([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
DATETIME_RE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"
DECIMAL_RE = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"


def _typed(column: str) -> Column:
    """The typed value of one listing column; NULL when the cell doesn't match its format."""
    c = F.col(column)
    if column == "date":
        return F.when(c.rlike(DATE_RE), c.try_cast("date"))
    if column == "datetime":
        return F.when(c.rlike(DATETIME_RE), c.try_cast("timestamp"))
    if column in ("latitude", "longitude"):
        return F.when(c.rlike(DECIMAL_RE), c.try_cast("double"))
    return c


PARSED_COLUMNS = ("date", "datetime", "latitude", "longitude")
TYPED_COLUMNS = ("date", "time", "datetime", "latitude", "longitude")


def type_listing(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Type the fifteen text listing columns of ``df``.

    Returns ``keep`` columns, the fifteen typed columns and ``bad_columns``,
    the names of the cells that failed (an empty array for a clean row).
    """
    keep = list(keep or [])
    # Values and texts side by side first, so that each cell is parsed once.
    typed = df.select(*keep, *[_typed(c).alias(c) for c in LISTING_COLUMNS],
                      *[F.col(c).alias(f"_text_{c}") for c in PARSED_COLUMNS])
    fails = {c: F.col(f"_text_{c}").isNotNull() & F.col(c).isNull() for c in PARSED_COLUMNS}
    fails["time"] = F.coalesce(~F.col("time").rlike(TIME_RE), F.lit(False))
    names = F.split(F.concat_ws(",", *[F.when(fails[c], F.lit(c)) for c in TYPED_COLUMNS]), ",")
    bad = F.when(reduce(or_, fails.values()), names).otherwise(F.array().cast("array<string>"))
    return typed.select(*keep, *LISTING_COLUMNS, bad.alias("bad_columns"))
