"""The merge truth table, hand-written, for the join merge and the per-id fold.

Listings here are made up for the test: only id, name and city vary.
"""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from snapmart.plans import loads
from snapmart.schemas import LISTING_COLUMNS
from snapmart.session import work_root

T1, T2, T3 = (dt.datetime(2025, 4, d) for d in (1, 2, 3))
NAMES = ["2025040100H_events.csv", "2025040200H_events.csv", "2025040300H_events.csv"]
LOAD1 = [("a", "A", "X"), ("b", "B", "X"), ("c", "C", None), ("d", "D", "X"), ("e", "E", "X"),
         ("g", "G", "X"), ("g", "G", "X"), (None, "N", "X")]
LOAD2 = [("a", "A", "X"), ("b", "B2", "X"), ("c", "C", "X"), ("d", "D2", None), ("f", "F", "X"),
         ("g", "G", "X"), ("g", "G", "X"), (None, "N", "X")]

DEFAULT = Counter([
    ("a", "A", "X", T1, None, True),
    ("b", "B", "X", T1, T2, False), ("b", "B2", "X", T3, None, True),
    ("c", "C", None, T1, None, True),
    ("d", "D", "X", T1, T2, False), ("d", "D2", None, T3, None, True),
    ("e", "E", "X", T1, None, True), ("f", "F", "X", T2, None, True),
    ("g", "G", "X", T1, None, True), ("g", "G", "X", T1, None, True),
    (None, "N", "X", T1, None, True), (None, "N", "X", T2, None, True),
    (None, "N", "X", T3, None, True),
])
CONVENTIONAL = Counter([
    ("a", "A", "X", T1, None, True),
    ("b", "B", "X", T1, T2, False), ("b", "B2", "X", T2, None, True),
    ("c", "C", None, T1, T2, False), ("c", "C", "X", T2, None, True),
    ("d", "D", "X", T1, T2, False), ("d", "D2", None, T2, None, True),
    ("e", "E", "X", T1, None, True), ("f", "F", "X", T2, None, True),
    ("g", "G", "X", T1, None, True), ("g", "G", "X", T1, None, True),
    (None, "N", "X", T1, None, True), (None, "N", "X", T2, None, True),
    (None, "N", "X", T3, None, True),
])

SCHEMA = "snapshot string, file_id long, row_no long, " + ", ".join(f"{c} string" for c in LISTING_COLUMNS)


def raw_rows(spark, loads_by_name):
    rows = []
    for f, (name, listing) in enumerate(loads_by_name):
        for i, (ident, title, city) in enumerate(listing, 1):
            cells = {"id": ident, "name": title, "city": city, "url": "https://example.org/e",
                     "date": "2025-05-01", "venue": "Hall"}
            rows.append((name, f, i) + tuple(cells.get(c) for c in LISTING_COLUMNS))
    return spark.createDataFrame(rows, SCHEMA)


def state(history):
    return Counter((r["id"], r["name"], r["city"], r["effective_start_date"],
                    r["effective_end_date"], r["is_current"]) for r in history.collect())


@pytest.mark.parametrize("reopen,null_safe,expected", [
    ("next_load", False, DEFAULT), ("same_load", True, CONVENTIONAL)])
@pytest.mark.parametrize("how", ["join_merge", "fold"])
def test_truth_table(spark, reopen, null_safe, expected, how):
    work = work_root(spark, "test-merge")
    raw = raw_rows(spark, [(NAMES[0], LOAD1), (NAMES[1], LOAD2), (NAMES[2], LOAD2)])
    store = loads.new_store(spark, None, f"{work}/history")
    staged = loads.stage(raw, f"{work}/staged")
    if how == "fold":
        loads.merge_many(store, staged, NAMES, reopen, null_safe, work=f"{work}/fold")
    else:
        for name in NAMES:
            loads.merge_one(store, staged, name, reopen, null_safe)
    assert state(store.history()) == expected


@pytest.mark.parametrize("how", ["join_merge", "fold"])
def test_conflicting_rows_reject_the_whole_merge(spark, how):
    work = work_root(spark, "test-conflict")
    first = [("h", "H", "X"), ("a", "A", "X")]
    second = [("h", "H1", "X"), ("h", "H2", "X"), ("a", "A2", "X"), ("z", "Z", "X")]
    raw = raw_rows(spark, [(NAMES[0], first), (NAMES[1], second)])
    store = loads.new_store(spark, None, f"{work}/history")
    staged = loads.stage(raw, f"{work}/staged")
    if how == "fold":
        metrics = loads.merge_many(store, staged, NAMES[:2], work=f"{work}/fold")
    else:
        metrics = [loads.merge_one(store, staged, n) for n in NAMES[:2]]
    assert [m["status"] for m in metrics] == [loads.MERGED, loads.FAILED_MERGE]
    assert state(store.history()) == Counter([("h", "H", "X", T1, None, True),
                                              ("a", "A", "X", T1, None, True)])


def test_bad_snapshot_is_skipped(spark):
    work = work_root(spark, "test-typing")
    raw = raw_rows(spark, [(NAMES[0], [("a", "A", "X")]), (NAMES[1], [("a", "A2", "X")])])
    raw = raw.withColumn("latitude", F.when(F.col("snapshot") == NAMES[1], "52,3"))
    store = loads.new_store(spark, None, f"{work}/history")
    staged = loads.stage(raw, f"{work}/staged")
    metrics = loads.merge_many(store, staged, NAMES[:2], work=f"{work}/fold")
    assert [m["status"] for m in metrics] == [loads.MERGED, loads.FAILED_TYPING]
    assert state(store.history()) == Counter([("a", "A", "X", T1, None, True)])


def test_fold_equals_one_merge_after_another(spark, sf0001):
    """Replaying real snapshots: the fold and snapshot-by-snapshot merges agree."""
    from snapmart.sources import tables
    for reopen, null_safe in [("next_load", False), ("same_load", True)]:
        work = work_root(spark, "test-fold")
        raw = tables.snapshots(spark, sf0001)
        names = sorted(r[0] for r in raw.select("snapshot").distinct().collect())[:10]
        raw = raw.where(F.col("snapshot").isin(names))
        staged = loads.stage(raw, f"{work}/staged")
        a = loads.new_store(spark, tables.history(spark, sf0001), f"{work}/a")
        loads.merge_many(a, staged, names, reopen, null_safe, work=f"{work}/fold")
        b = loads.new_store(spark, tables.history(spark, sf0001), f"{work}/b")
        for n in names:
            loads.merge_one(b, staged, n, reopen, null_safe)
            if n in names[2:9:3]:  # the history in between can be read from either store
                now, then = b.history(), a.history_after(n)
                assert now.exceptAll(then).count() == 0 and then.exceptAll(now).count() == 0
        ha, hb = a.history(), b.history()
        assert ha.exceptAll(hb).count() == 0 and hb.exceptAll(ha).count() == 0


def test_closed_rows_never_change_and_flags_agree(spark, sf0001):
    from snapmart.sources import tables
    result = loads.replay_all(spark, sf0001)
    history = result.history()
    before = tables.history(spark, sf0001).where(~F.col("is_current"))
    assert before.exceptAll(history).count() == 0
    written = history.where(F.col("effective_start_date") >= F.lit(T1.replace(month=3, day=1)))
    assert written.where(F.col("is_current") != F.col("effective_end_date").isNull()).count() == 0
    merged = [m for m in result.metrics if m["status"] == loads.MERGED]
    for prev, cur in zip(merged, merged[1:]):
        assert cur["n_open_after"] == prev["n_open_after"] - cur["n_closed"] + cur["n_inserted"]


def test_history_after_each_snapshot(spark):
    work = work_root(spark, "test-after")
    raw = raw_rows(spark, [(NAMES[0], [("a", "A", "X")]), (NAMES[1], [("a", "A2", "X")]),
                           (NAMES[2], [("a", "A2", "X"), (None, "N", "X")])])
    store = loads.new_store(spark, None, f"{work}/history")
    loads.merge_many(store, loads.stage(raw, f"{work}/staged"), NAMES, work=f"{work}/fold")
    closed = ("a", "A", "X", T1, T2, False)
    assert state(store.history_after(NAMES[0])) == Counter([("a", "A", "X", T1, None, True)])
    assert state(store.history_after(NAMES[1])) == Counter([closed])
    assert state(store.history_after(NAMES[2])) == Counter(
        [closed, ("a", "A2", "X", T3, None, True), (None, "N", "X", T3, None, True)])
    with pytest.raises(ValueError):
        store.history_after("2024010100H_events.csv")
