"""Load jobs: the ledger consumes each snapshot once; staging dispositions; daily ingest."""
from snapmart.plans import loads
from snapmart.session import work_root
from snapmart.sources import tables


def test_second_run_consumes_nothing(spark, sf0001):
    work = work_root(spark, "test-ledger")
    store = loads.new_store(spark, tables.history(spark, sf0001), f"{work}/history")
    first = loads.load_landed(spark, sf0001, store, None, work)
    history = store.history()
    n_ledger = store.ledger().count()
    second = loads.load_landed(spark, sf0001, store, None, work)
    assert n_ledger > 0
    assert store.ledger().count() == n_ledger
    assert all(m["status"] != loads.MERGED for m in second.metrics)
    assert store.history().exceptAll(history).count() == 0
    failed = set(first.failed)
    consumed = {r[0] for r in store.ledger().select("snapshot").distinct().collect()}
    assert not (failed & consumed)


def test_load_of_one_day_equals_replay_of_its_snapshots(spark, sf0001):
    work = work_root(spark, "test-day")
    store = loads.new_store(spark, tables.history(spark, sf0001), f"{work}/history")
    loads.load_landed(spark, sf0001, store, "20250320", work)
    names = [r[0] for r in store.ledger().select("snapshot").distinct().collect()]
    assert sorted(names) == ["2025032000H_events.csv", "2025032012H_events.csv"]
    replayed = loads.replay_all(spark, sf0001, snapshots=sorted(names)).history()
    assert store.history().exceptAll(replayed).count() == 0
    assert replayed.exceptAll(store.history()).count() == 0


def test_compaction_keeps_history_and_ledger(spark, sf0001):
    work = work_root(spark, "test-compact")
    store = loads.new_store(spark, tables.history(spark, sf0001), f"{work}/history")
    loads.load_landed(spark, sf0001, store, "20250320", work)
    loads.load_landed(spark, sf0001, store, "20250321", work)
    history, ledger = store.history(), store.ledger()
    n_history, n_ledger = history.count(), ledger.count()
    store.compact()
    assert store.history().count() == n_history
    assert store.history().exceptAll(history).count() == 0
    assert store.ledger().count() == n_ledger
    loads.load_landed(spark, sf0001, store, "20250321", work)
    assert store.history().count() == n_history


def test_second_run_changes_nothing_on_odd_rows(spark, data_dir):
    import os
    odd = f"{data_dir}/odd"
    if not os.path.isdir(odd):
        return
    work = work_root(spark, "test-ledger-odd")
    store = loads.new_store(spark, None, f"{work}/history", base_path=tables.table_path(odd, "event_history"))
    loads.load_landed(spark, odd, store, None, work)
    history, steps = store.history(), len(store.commits())
    second = loads.load_landed(spark, odd, store, None, work)
    assert len(store.commits()) == steps and not second.metrics
    assert store.history().exceptAll(history).count() == 0


def test_first_load_creates_the_history(spark, sf0001, tmp_path):
    store = loads.input_store(spark, str(tmp_path / "no-tables"), str(tmp_path / "history"))
    assert store.history().count() == 0 and len(store.history().columns) == 18


def test_a_failed_snapshot_fails_the_run(spark, sf0001, tmp_path):
    store = loads.input_store(spark, sf0001, str(tmp_path / "history"))
    result = loads.load_landed(spark, sf0001, store, None, str(tmp_path))
    run = store.runs().first()
    assert run["status"] == ("failed" if result.failed else "succeeded")
    assert sorted(run["failed_snapshots"]) == sorted(result.failed)
