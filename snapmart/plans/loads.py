"""Loading snapshots into the type-2 history: merge, replay, daily load, ledger.

Staging types every snapshot to load in one pass and writes the rows, with
per-snapshot row and bad-row counts.  A snapshot with a bad row fails typing
and is skipped (and stays unconsumed).  Snapshots mostly list what the one
before them did, so loads of many write equal rows once, with the snapshots
that list them.

- A single snapshot is merged by the join-based merge (``operators.scd2``).
- Several snapshots (a backfill, a catch-up load, a stream micro-batch) are
  merged by the per-id fold (``operators.scd2_fold``): one shuffle for all of
  them instead of one pass over the open versions per snapshot, with exactly
  the same result as merging them one by one in name order.

Either way the result is committed as one new step of the ``HistoryStore``,
together with the ledger rows of the files it consumed.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapmart.functions.dates import load_ts_of
from snapmart.functions.typing import type_listing
from snapmart.operators import scd2, scd2_fold
from snapmart.schemas import LISTING_COLUMNS, TRACKED_COLUMNS
from snapmart.session import path_exists, prepare, work_root
from snapmart.sources import tables
from snapmart.sources.history_store import HistoryStore
from snapmart.sources.landing import discover

log = logging.getLogger("snapmart.loads")

MERGED, FAILED_TYPING, FAILED_MERGE = "merged", "failed_typing", "failed_merge"

METRICS_SCHEMA = T.StructType([
    T.StructField("snapshot", T.StringType()),
    T.StructField("load_ts", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("n_staged", T.LongType()),
    T.StructField("n_closed", T.LongType()),
    T.StructField("n_inserted", T.LongType()),
    T.StructField("n_open_after", T.LongType()),
])


@dataclass
class LoadResult:
    store: HistoryStore
    metrics: list = field(default_factory=list)

    @property
    def failed(self) -> list[str]:
        return [m["snapshot"] for m in self.metrics if m["status"] != MERGED]

    def history(self) -> DataFrame:
        return self.store.history()

    def metrics_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([tuple(m[f] for f in METRICS_SCHEMA.fieldNames())
                                      for m in self.metrics], METRICS_SCHEMA)


@dataclass
class Staged:
    """Typed rows of several snapshots, written once, partitioned by snapshot."""
    spark: SparkSession
    path: str
    counts: dict  # snapshot -> (n_rows, n_bad_rows)

    def passes(self, snapshot: str) -> bool:
        return self.counts.get(snapshot, (0, 0))[1] == 0

    def n_rows(self, snapshot: str) -> int:
        return self.counts.get(snapshot, (0, 0))[0]

    def sightings(self, snapshots: list[str], path: str) -> tuple[DataFrame, list[str]]:
        """The ``sightings`` of ``snapshots``, and the order of their places."""
        return scd2_fold.sightings(self.all_rows(), snapshots, path), snapshots

    def all_rows(self) -> DataFrame:
        if not self.counts:
            schema = type_listing(self.spark.createDataFrame(
                [], "snapshot string, file_id long, row_no long, "
                + ", ".join(f"{c} string" for c in LISTING_COLUMNS)),
                keep=["snapshot", "file_id", "row_no"]).schema
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(self.path)

    def rows(self, snapshot: str) -> DataFrame:
        """Typed rows of one snapshot with a row key unique within the stage."""
        place = [F.col("_metadata.file_name"), F.col("_metadata.row_index").cast("string")] if self.counts else []
        df = self.all_rows().select("*", F.concat_ws(":", *place, F.lit("s")).alias("_rk"))
        return df.where(F.col("snapshot") == snapshot).select("file_id", "row_no", *LISTING_COLUMNS, "_rk")


def stage(raw: DataFrame, path: str) -> Staged:
    """Type the snapshot rows of ``raw`` in one pass and write them once.

    Counts per snapshot are read back from two small columns of the written
    files, so the raw rows are scanned once.
    """
    spark = raw.sparkSession
    typed = type_listing(raw, keep=["snapshot", "file_id", "row_no"])
    typed.write.mode("overwrite").parquet(path)
    written = spark.read.parquet(path)
    counts = {r["snapshot"]: (r["n"], r["bad"]) for r in
              written.groupBy("snapshot").agg(
                  F.count(F.lit(1)).alias("n"),
                  F.sum((F.size("bad_columns") > 0).cast("long")).alias("bad")).collect()}
    return Staged(spark, path, counts)


@dataclass
class StagedListings:
    """Typed rows of several snapshots, equal ones written once with the snapshots that list them."""
    listings: DataFrame
    order: list[str]
    counts: dict  # snapshot -> (n_rows, n_bad_rows)

    passes, n_rows = Staged.passes, Staged.n_rows

    def sightings(self, snapshots: list[str], path: str) -> tuple[DataFrame, list[str]]:
        """The ``sightings`` of ``snapshots``, and the order of their places; they are written already."""
        known = self.listings.where(F.col("id").isNotNull()).drop("is_bad")
        return scd2_fold.only(known, self.order, snapshots), self.order

    def all_rows(self) -> DataFrame:
        """One row per staged row: its snapshot and the typed columns."""
        names = F.array(*[F.lit(s) for s in self.order])
        places = self.listings.select("*", F.explode(scd2_fold.places_of(self.listings)).alias("_place"))
        return places.select(F.get(names, F.col("_place")).alias("snapshot"), *LISTING_COLUMNS,
                             F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))).alias("_copy")).drop("_copy")


def stage_listings(raw: DataFrame, path: str, order: list[str]) -> StagedListings:
    """Type the rows of the snapshots in ``order`` in one pass and write equal ones once.

    ``order`` is the one in which the snapshots will be merged.
    """
    typed = type_listing(raw, keep=["snapshot"]).withColumn("is_bad", F.size("bad_columns") > 0)
    listings = scd2_fold.listings(typed, order, path, flags=("is_bad",))
    per_place = (listings.select("is_bad", "copies", F.explode(scd2_fold.places_of(listings)).alias("place"))
                 .groupBy("place").agg(F.sum("copies").alias("n"),
                                       F.sum(F.when(F.col("is_bad"), F.col("copies")).otherwise(0)).alias("bad")))
    return StagedListings(listings, order, {order[r["place"]]: (r["n"], r["bad"]) for r in per_place.collect()})


def merge_one(store: HistoryStore, staged: Staged, snapshot: str,
              reopen: str = "next_load", null_safe: bool = False,
              consumed: DataFrame | None = None, load_ts: datetime | None = None,
              request_id: str | None = None) -> dict:
    """Merge one staged snapshot with the join-based merge and commit it.

    The load time is the hour in the snapshot's name unless ``load_ts`` is given.
    With ``request_id`` the store remembers what the load of that fetch session did.
    """
    n_rows = staged.n_rows(snapshot)
    row = dict(request_id=request_id, snapshot=snapshot, load_ts=load_ts or load_ts_of(snapshot), n_rows=n_rows,
               n_staged=n_rows, n_closed=0, n_inserted=0)

    def failed(status: str, n_staged: int) -> dict:
        found = row | dict(status=status, n_staged=n_staged, n_open_after=store.open_rows().count())
        if request_id is not None:
            store.record_failure(found)
        return found

    def merged(counts: dict) -> dict:
        return row | dict(status=MERGED, **{c: counts[c] for c in ("n_closed", "n_inserted", "n_open_after")})

    if not staged.passes(snapshot):
        log.warning("snapshot %s fails typing; skipped and left unconsumed", snapshot)
        return failed(FAILED_TYPING, 0)
    rows = staged.rows(snapshot).withColumn(
        "_rk", F.concat(F.lit(f"{store.next_step()}:"), F.col("_rk")))
    after = scd2.merge(store.open_rows(), rows, row["load_ts"], reopen=reopen, null_safe=null_safe)
    ok, counts = store.write_step(after, scd2.merge_metrics(), snapshot, changes=F.col("_tag") != scd2.KEPT,
                                  accept=lambda m: m["n_conflicts"] == 0, consumed=consumed,
                                  positions={snapshot: 0}, outcome=merged if request_id is not None else None)
    if not ok:
        log.warning("merge of %s rejected: %s open versions changed by different rows",
                    snapshot, counts["n_conflicts"])
        return failed(FAILED_MERGE, n_rows)
    return merged(counts)


def _rejected_snapshots(open_rows: DataFrame, seen: DataFrame, places: list[str], snapshots: list[str],
                        reopen: str, null_safe: bool, work: str) -> set[str]:
    """Snapshots whose merge must be rejected, in a sequence of merges.

    A merge is rejected when one open version is changed by two different
    staged rows, which needs an id staged with two different versions in that
    snapshot.  Only such ids are folded here, repeatedly, each time dropping
    the earliest rejected snapshot, until none is left; the full fold then
    runs once.
    """
    spark = seen.sparkSession
    scd2_fold.differing_ids(seen).write.mode("overwrite").parquet(f"{work}/ids")
    suspects = spark.read.parquet(f"{work}/ids")
    if suspects.isEmpty():
        return set()
    # Written once, since every round folds them again.
    open_rows.join(suspects, "id", "left_semi").write.mode("overwrite").parquet(f"{work}/open")
    seen.join(suspects, "id", "left_semi").write.mode("overwrite").parquet(f"{work}/seen")
    o, r = spark.read.parquet(f"{work}/open"), spark.read.parquet(f"{work}/seen")
    rejected: set[str] = set()
    while True:
        live = [s for s in snapshots if s not in rejected]
        found = sorted(c["_closed"] for c in
                       scd2_fold.conflicts(scd2_fold.fold_merge(o, r, places, live, reopen, null_safe))
                       .collect())
        if not found:
            return rejected
        log.warning("merge of %s rejected: an open version is changed by different rows",
                    live[found[0]])
        rejected.add(live[found[0]])


def merge_many(store: HistoryStore, staged: Staged | StagedListings, snapshots: list[str],
               reopen: str = "next_load", null_safe: bool = False,
               consumed=None, work: str | None = None, label: str = "batch",
               in_given_order: bool = False) -> list[dict]:
    """Merge ``snapshots`` in name order (or as given) as one committed step.

    Equivalent to merging them one at a time: failed snapshots are skipped and
    reported, and the store can return the history after each snapshot.  ``consumed(merged_names)`` returns the ledger rows to commit
    with the step.
    """
    spark = store.spark
    snapshots = list(snapshots) if in_given_order else sorted(snapshots)
    failed_typing = [s for s in snapshots if not staged.passes(s)]
    for s in failed_typing:
        log.warning("snapshot %s fails typing; skipped and left unconsumed", s)
    order = [s for s in snapshots if staged.passes(s)]
    with_rows = [s for s in order if staged.n_rows(s) > 0]
    open_rows = store.open_rows()
    n_open_before = open_rows.count()
    work = work or f"{store.root}/_work"
    rejected: set[str] = set()
    live, opened, closed, nulls, history, replaced = [], {}, {}, {}, None, None
    if with_rows:
        rows = staged.all_rows()
        out = f"{work}/fold-{store.next_step():06d}"
        seen, places = staged.sightings(with_rows, f"{out}/seen")
        rejected = _rejected_snapshots(open_rows, seen, places, with_rows, reopen, null_safe,
                                       f"{work}/probe-{store.next_step():06d}")
        live = [s for s in with_rows if s not in rejected]
        out = f"{out}/versions"
        scd2_fold.fold_merge(open_rows, seen, places, live, reopen, null_safe).write.mode("overwrite").parquet(out)
        folded = spark.read.parquet(out)
        if not scd2_fold.conflicts(folded).isEmpty():
            raise RuntimeError("fold found a rejected merge the probe missed")
        opened, closed = ({r[0]: r[1] for r in folded.groupBy(by).agg(F.sum("_copies")).collect()}
                          for by in ("_opened", "_closed"))  # one row per snapshot
        nulls = {r["snapshot"]: r["n"] for r in rows.where(
            F.col("id").isNull() & F.col("snapshot").isin(live)).groupBy("snapshot").agg(
            F.count(F.lit(1)).alias("n")).collect()}
        # An id whose versions all stayed as they were isn't written again.
        history = scd2_fold.to_history(folded).unionByName(
            scd2_fold.null_id_inserts(rows, live), allowMissingColumns=True)
        replaced = open_rows.join(folded.select("id").distinct(), "id", "left_semi").select("_rk")
    merged = [s for s in order if s not in rejected]
    metrics, n_open, seq, positions = [], n_open_before, -1, {}
    for s in snapshots:
        row = dict(snapshot=s, load_ts=load_ts_of(s), n_staged=staged.n_rows(s),
                   n_closed=0, n_inserted=0)
        if s in failed_typing:
            metrics.append(dict(row, status=FAILED_TYPING, n_staged=0, n_open_after=n_open))
        elif s in rejected:
            metrics.append(dict(row, status=FAILED_MERGE, n_open_after=n_open))
        else:
            has_rows = staged.n_rows(s) > 0
            seq += has_rows
            ins = opened.get(seq, 0) + nulls.get(s, 0) if has_rows else 0
            cls = closed.get(seq, 0) if has_rows else 0
            n_open = n_open - cls + ins
            metrics.append(dict(row, status=MERGED, n_closed=cls, n_inserted=ins,
                                n_open_after=n_open))
        positions[s] = seq
    ledger_rows = consumed(merged) if consumed else None
    if merged:
        store.write_step(history, [], label, consumed=ledger_rows, positions=positions, replaced=replaced)
    return metrics


def new_store(spark: SparkSession, history: DataFrame | None, path: str,
              base_path: str | None = None) -> HistoryStore:
    """A history store at ``path`` starting from ``history`` (copied) or ``base_path`` (in place)."""
    store = HistoryStore(spark, path)
    store.bootstrap(history, base_path)
    return store


def input_store(spark: SparkSession, root: str, path: str) -> HistoryStore:
    """A history store at ``path`` starting from ``event_history`` under ``root``, or empty without it."""
    base = tables.table_path(root, "event_history")
    return new_store(spark, None, path, base_path=base if path_exists(spark, base) else None)


def replay_all(spark: SparkSession, root: str, reopen: str = "next_load",
               null_safe: bool = False, snapshots: list[str] | None = None,
               work: str | None = None) -> LoadResult:
    """Replay snapshots (default: every one in ``listing_snapshots``) into ``event_history``."""
    prepare(spark)
    work = work or work_root(spark, "replay")
    store = input_store(spark, root, f"{work}/history")
    raw = tables.snapshots(spark, root)
    if snapshots is not None:
        raw = raw.where(F.col("snapshot").isin(snapshots))
    names = sorted([r[0] for r in raw.select("snapshot").distinct().collect()] if snapshots is None else snapshots)
    staged = stage_listings(raw, f"{work}/staged", names)
    metrics = merge_many(store, staged, names, reopen, null_safe, work=f"{work}/fold",
                         label="replay")
    return LoadResult(store, metrics)


def finish_run(store: HistoryStore, metrics: list[dict], label: str, files: DataFrame) -> LoadResult:
    """Record how a run over ``files`` ended; a failed snapshot fails the run.

    Files of failed snapshots stay out of the ledger and are kept apart, so
    later runs do not retry them against a newer history.
    """
    result = LoadResult(store, metrics)
    if result.failed:
        log.error("run %s failed for %s; they stay unconsumed", label, result.failed)
        store.record_failed(files.where(F.col("snapshot").isin(result.failed))
                            .withColumn("load_ts", F.lit(None).cast("timestamp")))
    store.record_run(label, result.failed)
    return result


def load_landed(spark: SparkSession, root: str, store: HistoryStore, day: str | None,
                work: str) -> LoadResult:
    """One run of the load job: merge the unconsumed snapshot files of ``day``.

    A file is consumed when its ``(path, modified_at)`` is in the ledger.  The
    ledger rows of the merged snapshots (empty ones included) are committed
    with the merge; failed snapshots stay unconsumed for the next run.
    """
    files = discover(tables.landed_files(spark, root), day)
    pending = (files.join(store.ledger().select("path", "modified_at"),
                          ["path", "modified_at"], "left_anti")
               .join(store.failed_files().select("path", "modified_at"),
                     ["path", "modified_at"], "left_anti"))
    run = f"{work}/run-{store.next_step():06d}"
    pending.write.mode("overwrite").parquet(f"{run}/pending")
    pending = spark.read.parquet(f"{run}/pending")
    names = sorted(r["snapshot"] for r in pending.select("snapshot").distinct().collect())
    if not names:
        return LoadResult(store, [])
    raw = (tables.snapshots(spark, root).where(F.col("snapshot").isin(names)).drop("snapshot")
           .join(pending.select("file_id", "snapshot"), "file_id"))
    # The staging table holds the rows of a day; a load of all days writes equal rows once.
    staged = stage(raw, f"{run}/stg_events") if day else stage_listings(raw, f"{run}/staged", names)

    def consumed(merged):
        return (pending.where(F.col("snapshot").isin(merged))
                .withColumn("load_ts", F.to_timestamp(F.concat(
                    F.substring("snapshot", 1, 10), F.lit("Z")), "yyyyMMddHHX")))

    metrics = merge_many(store, staged, names, consumed=consumed, work=f"{run}/fold",
                         label=f"load-{day or 'all'}")
    return finish_run(store, metrics, f"load-{day or 'all'}", pending)


def run_scd2_merge(spark: SparkSession, root: str,
                   snapshot: str = "2025030100H_events.csv") -> DataFrame:
    """Merge one snapshot into the history with the source system's rules."""
    return _merge_single(spark, root, snapshot, "next_load", False)


def run_scd2_merge_conventional(spark: SparkSession, root: str,
                                snapshot: str = "2025030100H_events.csv") -> DataFrame:
    """Merge one snapshot as textbook type-2 (NULL-aware, reopened in the same load)."""
    return _merge_single(spark, root, snapshot, "same_load", True)


def _merge_single(spark, root, snapshot, reopen, null_safe) -> DataFrame:
    prepare(spark)
    work = work_root(spark, "merge")
    store = input_store(spark, root, f"{work}/history")
    raw = tables.snapshots(spark, root).where(F.col("snapshot") == snapshot)
    staged = stage(raw, f"{work}/staged")
    if staged.n_rows(snapshot):
        merge_one(store, staged, snapshot, reopen, null_safe)
    return store.history()


def run_scd2_replay(spark: SparkSession, root: str) -> DataFrame:
    """Replay all snapshots in name order with the source system's rules."""
    return replay_all(spark, root).history()


def run_scd2_replay_conventional(spark: SparkSession, root: str) -> DataFrame:
    """Replay all snapshots in name order as textbook type-2."""
    return replay_all(spark, root, reopen="same_load", null_safe=True).history()


def run_replay_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot of the replay: outcome and rows staged, closed and inserted.

    Snapshots are those discovered among the landed files, so a snapshot whose
    files hold no rows is reported too.
    """
    prepare(spark)
    names = sorted(r["snapshot"] for r in discover(tables.landed_files(spark, root))
                   .select("snapshot").distinct().collect())
    result = replay_all(spark, root, snapshots=names)
    return result.metrics_frame(spark)


def run_load_history(spark: SparkSession, root: str, day: str = "20250320") -> DataFrame:
    """Daily load: merge one day's landed snapshots and mark them consumed."""
    prepare(spark)
    work = work_root(spark, "load_history")
    store = input_store(spark, root, f"{work}/history")
    load_landed(spark, root, store, day, work)
    return store.history()


def run_consume_once(spark: SparkSession, root: str) -> DataFrame:
    """Load every unconsumed snapshot, then run again: the ledger shows each file once."""
    prepare(spark)
    work = work_root(spark, "consume_once")
    store = input_store(spark, root, f"{work}/history")
    load_landed(spark, root, store, None, work)
    steps = len(store.commits())
    load_landed(spark, root, store, None, work)
    if len(store.commits()) != steps:
        raise RuntimeError("a second load run over the same landing state merged again")
    return store.ledger()


def run_merge_preview(spark: SparkSession, root: str,
                      snapshot: str = "2025030100H_events.csv") -> DataFrame:
    """Dry run: what a default merge of ``snapshot`` would do with each staged row."""
    from snapmart.operators.snapshots import passing_rows
    prepare(spark)
    raw = tables.snapshots(spark, root).where(F.col("snapshot") == snapshot)
    staged = passing_rows(raw)
    open_rows = tables.history(spark, root).where(F.col("is_current"))
    return scd2.preview(open_rows, staged)


def run_landing_discovery(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Landed CSV snapshot files of ``day`` (``yyyyMMdd``), or of every day when None."""
    prepare(spark)
    return discover(tables.landed_files(spark, root), day)
