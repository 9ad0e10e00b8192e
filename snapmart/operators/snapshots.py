"""Typed snapshot rows and per-snapshot pass/fail.

A snapshot passes only when every one of its rows types cleanly (see
``snapmart.functions.typing``).  Deciding that needs the set of failing
snapshot names, which holds at most one row per snapshot: that set is the only
thing broadcast, whatever the size of the snapshots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from snapmart.functions.typing import type_listing
from snapmart.schemas import LISTING_COLUMNS, TRACKED_COLUMNS

ROW_KEYS = ["snapshot", "file_id", "row_no"]


def typed_rows(raw: DataFrame) -> DataFrame:
    """Every snapshot row typed, with ``bad_columns`` naming failing cells."""
    return type_listing(raw, keep=ROW_KEYS)


def failing_snapshots(typed: DataFrame) -> DataFrame:
    """Names of snapshots holding at least one bad row (one row per snapshot)."""
    return typed.where(F.size("bad_columns") > 0).select("snapshot").distinct()


def passing_rows(raw: DataFrame) -> DataFrame:
    """Typed rows of the snapshots whose rows all type cleanly."""
    typed = typed_rows(raw)
    bad = failing_snapshots(typed)
    # at most one row per snapshot name: safe to broadcast
    return (typed.join(F.broadcast(bad), "snapshot", "left_anti")
            .select(*ROW_KEYS, *LISTING_COLUMNS))


def quarantine(raw: DataFrame) -> DataFrame:
    """Bad rows of failing snapshots with the names of the failing columns."""
    return typed_rows(raw).where(F.size("bad_columns") > 0).select(
        "snapshot", "file_id", "row_no", "bad_columns")


def snapshot_sequence(snapshots: DataFrame) -> DataFrame:
    """(snapshot, previous_snapshot) over the distinct names in name order.

    The input holds one row per snapshot name, so the un-partitioned window
    sorts a handful of rows, never the listing rows.
    """
    names = snapshots.select("snapshot").distinct()
    return names.withColumn(
        "previous_snapshot", F.lag("snapshot").over(Window.orderBy("snapshot")))


def row_signature(columns: list[str] = TRACKED_COLUMNS):
    """Exact text image of a row: field names are kept, so NULLs stay apart."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]))


def row_digest(columns: list[str] = TRACKED_COLUMNS):
    """SHA-256 of a row's exact text image: tells rows apart in 32 bytes, however long their texts."""
    return F.unhex(F.sha2(row_signature(columns), 256))
