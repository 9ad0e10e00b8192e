"""Turn a damaged type-2 history into one unbroken chain of versions per event."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapmart.schemas import HISTORY_COLUMNS, LISTING_COLUMNS, TRACKED_COLUMNS


def repair(history: DataFrame) -> DataFrame:
    """The versions of each non-NULL id, without repeats, overlaps or gaps.

    Of rows that begin together the current one stays, then the one that ends last,
    then the least.  Rows in a run that agree in all listing columns are one version,
    which holds until the next one begins.  The last version stays open if any of its
    rows is current; otherwise it ends at the latest time its rows name.

    An id is shuffled once; every window below finds it in place.
    """
    rows = history.where(F.col("id").isNotNull()).select(*HISTORY_COLUMNS).repartition("id")
    best = Window.partitionBy("id", "effective_start_date").orderBy(
        F.desc("is_current"), F.desc_nulls_last("effective_end_date"),
        *[F.asc_nulls_first(c) for c in TRACKED_COLUMNS])
    rows = rows.withColumn("_nth", F.row_number().over(best)).where(F.col("_nth") == 1)
    along = Window.partitionBy("id").orderBy(F.asc_nulls_first("effective_start_date"))
    same = reduce(and_, [F.col(c).eqNullSafe(F.lag(c).over(along)) for c in TRACKED_COLUMNS])
    begins = (~same | (F.row_number().over(along) == 1)).cast("long")
    rows = rows.withColumn("_begins", begins).withColumn("_version", F.sum("_begins").over(along))
    versions = rows.groupBy("id", "_version").agg(
        *[F.first(c).alias(c) for c in TRACKED_COLUMNS],
        F.min("effective_start_date").alias("effective_start_date"), F.max("is_current").alias("_open"),
        F.greatest(F.max("effective_start_date"), F.max("effective_end_date")).alias("_until"))
    following = Window.partitionBy("id").orderBy("_version")
    last = F.lead("_version").over(following).isNull()
    end = F.when(~last, F.lead("effective_start_date").over(following)).when(~F.col("_open"), F.col("_until"))
    return versions.select(*LISTING_COLUMNS, "effective_start_date", end.alias("effective_end_date")).withColumn(
        "is_current", F.col("effective_end_date").isNull())
