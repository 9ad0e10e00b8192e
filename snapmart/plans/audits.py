"""Checks and repairs of what the jobs wrote: the landing, the history and the star."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart.operators.repair import repair
from snapmart.operators.star import Star, current_rows
from snapmart.plans import loads
from snapmart.plans.extract_jobs import session_names
from snapmart.plans.star_jobs import refresh_star
from snapmart.schemas import LISTING_COLUMNS
from snapmart.session import prepare, work_root
from snapmart.sources import pages as P, tables

log = logging.getLogger("snapmart.audits")


# ---- landing --------------------------------------------------------------

def compare_landing(pages: DataFrame, landed: DataFrame) -> DataFrame:
    """``snapshot``, the listing columns, ``n_extracted``, ``n_landed``: one row per different listing.

    Only snapshots with records in ``pages`` are compared.  Texts are compared
    exactly, and an empty one counts as NULL, as it does in a CSV file.
    """
    names = session_names(pages).select("request_id", "snapshot")  # one row per fetch session
    extracted = P.page_records(pages, start_page=0).join(names, "request_id")
    found = extracted.select("snapshot").distinct()
    sides = [extracted.withColumn("_side", F.lit(True)),
             landed.join(found, "snapshot", "left_semi").withColumn("_side", F.lit(False))]
    texts = [F.when(F.col(c) != "", F.col(c)).alias(c) for c in LISTING_COLUMNS]
    rows = reduce(DataFrame.unionByName, [s.select("snapshot", *texts, "_side") for s in sides])
    return rows.groupBy("snapshot", *LISTING_COLUMNS).agg(
        F.count_if("_side").alias("n_extracted"), F.count_if(~F.col("_side")).alias("n_landed"))


def reconcile_landing(pages: DataFrame, landed: DataFrame, path: str) -> DataFrame:
    """Listings lost, added or altered on the way from the pages to each snapshot.

    Repeats count.  What differs is written under ``path``, in ``differs=true``, so
    that it can be repaired.
    """
    compared = compare_landing(pages, landed)
    compared.withColumn("differs", F.col("n_extracted") != F.col("n_landed")).write.mode("overwrite").partitionBy(
        "differs").parquet(path)
    rows = landed.sparkSession.read.schema(compared.schema).parquet(path)
    missing = F.greatest(F.col("n_extracted") - F.col("n_landed"), F.lit(0))
    extra = F.greatest(F.col("n_landed") - F.col("n_extracted"), F.lit(0))
    # By id first, so that an altered listing is seen as missing and extra in one place.
    per_id = rows.groupBy("snapshot", "id").agg(
        F.sum("n_extracted").alias("n_extracted"), F.sum("n_landed").alias("n_landed"),
        F.sum(missing).alias("n_missing"), F.sum(extra).alias("n_extra"))
    altered = F.col("id").isNotNull() & (F.col("n_missing") > 0) & (F.col("n_extra") > 0)
    return per_id.groupBy("snapshot").agg(
        *[F.sum(c).alias(c) for c in ("n_extracted", "n_landed", "n_missing", "n_extra")],
        F.count_if(altered).alias("n_altered"))


def run_landing_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Compare the records in the raw pages with the snapshots that landed."""
    prepare(spark)
    return reconcile_landing(tables.pages(spark, root), tables.snapshots(spark, root),
                             f"{work_root(spark, 'reconciliation')}/compared")


# ---- history ----------------------------------------------------------------

def run_history_repair(spark: SparkSession, root: str) -> DataFrame:
    """Repair the history as a new version, with the rows without an id kept apart."""
    prepare(spark)
    store = loads.input_store(spark, root, f"{work_root(spark, 'repair')}/history")
    history = store.history()
    store.quarantine(history.where(F.col("id").isNull()))
    store.rebase(repair(history))
    return store.history()


# ---- star -------------------------------------------------------------------

def _repeated(table: DataFrame, column: str, or_null: bool = False) -> DataFrame:
    """Number of rows whose value in ``column`` occurs more than once, or is NULL."""
    per_value = table.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    fails = F.col(column).isNotNull() & (F.col("_n") > 1)
    return _total(per_value.where(fails | F.col(column).isNull() if or_null else fails))


def _unknown(table: DataFrame, key: str, dimension: DataFrame) -> DataFrame:
    """Number of rows whose ``key`` is NULL or missing from its dimension."""
    per_key = table.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return _total(per_key.join(dimension.select(key).distinct(), key, "left_anti"))


def _total(counts: DataFrame) -> DataFrame:
    return counts.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("n_failures"))


def check_star(star: Star, current: DataFrame) -> DataFrame:
    """``(test, n_failures)``: keys, references and row counts of the star built from ``current`` rows."""
    rows = star.fct_events.select(F.lit(1).alias("_n")).unionAll(current.select(F.lit(-1)))
    tests = {
        "event_key": _repeated(star.dim_event, "event_sk", or_null=True),
        "venue_key": _repeated(star.dim_venue, "venue_sk", or_null=True),
        "fact_key": _repeated(star.fct_events, "fct_event_sk", or_null=True),
        "event_id": _repeated(star.dim_event, "id"),
        "venue_name": _repeated(star.dim_venue, "venue"),
        "fact_event": _unknown(star.fct_events, "event_sk", star.dim_event),
        "fact_venue": _unknown(star.fct_events, "venue_sk", star.dim_venue),
        "fact_surplus": _total(rows),
    }
    return reduce(DataFrame.unionAll, [n.select(F.lit(name).alias("test"), "n_failures") for name, n in tests.items()])


def run_star_tests(spark: SparkSession, root: str) -> DataFrame:
    """Build the star and test its tables as written; failing tests are logged."""
    prepare(spark)
    history = tables.history(spark, root)
    work = work_root(spark, "star-tests")
    check_star(refresh_star(spark, history, root=f"{work}/star"), current_rows(history)).write.parquet(
        f"{work}/results")
    results = spark.read.parquet(f"{work}/results")
    for r in results.where(F.col("n_failures") != 0).collect():
        log.warning("star test %s fails for %d rows", r["test"], r["n_failures"])
    return results
