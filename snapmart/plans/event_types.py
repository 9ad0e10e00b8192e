"""Event types: what the listings service says about each event, now and over time.

An event's details hold a list of type entries.  The first entry marked primary
counts, or the first one if none is.  Segments are written alike whatever their
case; an empty or undefined segment or genre is NULL.  The same genre under two
segments is two types.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapmart.operators.star import current_rows
from snapmart.schemas import HISTORY_COLUMNS, LISTING_COLUMNS
from snapmart.session import prepare
from snapmart.sources import tables

TYPE = ["segment", "genre"]


def _known(text: Column) -> Column:
    text = F.trim(text)
    return F.when(~F.lower(text).isin("", "undefined"), text)


def event_types(details: DataFrame) -> DataFrame:
    """``(id, fetched_at, detail_id, segment, genre)``: the type in each fetch of an event's details."""
    entries = F.filter("classifications", lambda e: e.isNotNull())
    primary = F.filter(entries, lambda e: F.coalesce(e["primary"], F.lit(False)))
    entry = F.coalesce(F.get(primary, F.lit(0)), F.get(entries, F.lit(0)))
    return details.where(F.col("id").isNotNull()).select(
        "id", "fetched_at", "detail_id", F.initcap(_known(entry["segment"])).alias("segment"),
        _known(entry["genre"]).alias("genre"))


def events_by_type(current: DataFrame, details: DataFrame) -> DataFrame:
    """``(segment, genre, n_events, n_listings)`` of the current listings, by their latest known type."""
    latest = event_types(details).groupBy("id").agg(
        F.max_by(F.struct(*TYPE), F.struct("fetched_at", "detail_id")).alias("type"))
    listed = current.where(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    return listed.join(latest, "id", "left").groupBy("type.segment", "type.genre").agg(
        F.count(F.lit(1)).alias("n_events"), F.sum("n").alias("n_listings"))


def type_periods(details: DataFrame) -> DataFrame:
    """``(id, segment, genre, since, until)``: how long each type of an event held.

    The first period has no ``since`` and the last no ``until``.  Of details fetched
    at one time the greatest ``detail_id`` counts.
    """
    at_once = Window.partitionBy("id", "fetched_at").orderBy(F.desc("detail_id"))
    along = Window.partitionBy("id").orderBy("fetched_at")
    seen = event_types(details).repartition("id").withColumn("_nth", F.row_number().over(at_once)).where("_nth = 1")
    before = F.lag(F.struct(*TYPE)).over(along)
    changes = seen.select("*", before.alias("_before")).where(
        F.col("_before").isNull() | ~F.col("_before").eqNullSafe(F.struct(*TYPE)))
    first = F.row_number().over(along) == 1
    return changes.select("id", *TYPE, F.when(~first, F.col("fetched_at")).alias("since"),
                          F.lead("fetched_at").over(along).alias("until"))


def history_with_types(history: DataFrame, details: DataFrame) -> DataFrame:
    """``history`` with the type of its time, each row cut wherever its event was reclassified.

    Before an event's details were first fetched, it has the type they named then.
    The last piece of a row ends as the row does and is current if the row is; the
    pieces of a row join up to it.  Rows without an id or without details stay whole,
    as do rows that don't end after their start.
    """
    start, end = F.col("effective_start_date"), F.col("effective_end_date")
    since, until = F.col("since"), F.col("until")
    holds_at_start = (since.isNull() | (since <= start)) & (until.isNull() | (until > start))
    begins_inside = (since > start) & (end.isNull() | (since < end))
    rows = history.select(*HISTORY_COLUMNS)
    periods = type_periods(details).withColumnRenamed("id", "_id")
    keyed = rows.where(F.col("id").isNotNull()).join(
        periods, (F.col("id") == F.col("_id")) & (holds_at_start | begins_inside), "left")
    pieces = keyed.unionByName(rows.where(F.col("id").isNull()), allowMissingColumns=True)
    last = until.isNull() | F.coalesce(until >= end, F.lit(False))
    return pieces.select(
        *LISTING_COLUMNS, *TYPE, F.when(since > start, since).otherwise(start).alias("effective_start_date"),
        F.when(last, end).otherwise(until).alias("effective_end_date"), (F.col("is_current") & last).alias("is_current"))


def run_events_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Current events and listings per segment and genre."""
    prepare(spark)
    return events_by_type(current_rows(tables.history(spark, root)),
                          tables.read_table(spark, root, "event_classifications"))


def run_history_with_types(spark: SparkSession, root: str) -> DataFrame:
    """The history with event types, for reports by type of any past state."""
    prepare(spark)
    return history_with_types(tables.history(spark, root), tables.read_table(spark, root, "event_classifications"))
