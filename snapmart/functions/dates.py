"""Calendar helpers.

All helpers assume the session time zone is UTC (see ``snapmart.session``),
which is how the warehouse stamps loads and snapshot names.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

SNAPSHOT_SUFFIX = "H_events.csv"


def sunday_week(d: Column | str) -> Column:
    """Week of the year with weeks starting on Sunday, 0 to 53.

    Days before the first Sunday of the year are week 0 and every Sunday opens
    the next week (the ``%U`` convention).  Spark's ``weekofyear`` is ISO and
    differs on most days, so the week is computed from the day of the year and
    the day of the week (Sunday = 1).
    """
    d = F.col(d) if isinstance(d, str) else d
    return F.floor((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7).cast("int")


def hour_stamp(ts: Column | str) -> Column:
    """Snapshot stem of a run time: ``yyyyMMddHH`` followed by a literal ``H``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(ts, "yyyyMMddHH'H'")


def snapshot_load_ts(name: Column | str) -> Column:
    """Load time of a snapshot: the UTC hour encoded in its name."""
    name = F.col(name) if isinstance(name, str) else name
    return F.try_to_timestamp(F.concat(F.substring(name, 1, 10), F.lit("Z")),
                              F.lit("yyyyMMddHHX"))


def snapshot_day(name: Column | str) -> Column:
    """Calendar day encoded in a snapshot name."""
    name = F.col(name) if isinstance(name, str) else name
    return F.try_to_date(F.substring(name, 1, 8), "yyyyMMdd")


def load_ts_of(name: str) -> datetime:
    """Driver-side load time of a snapshot name, as an aware UTC datetime."""
    return datetime.strptime(name[:10], "%Y%m%d%H").replace(tzinfo=timezone.utc)
