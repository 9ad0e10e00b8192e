"""Loads of many snapshots stage equal rows once."""

from collections import Counter

from snapmart.plans import loads
from snapmart.schemas import LISTING_COLUMNS
from snapmart.sources import tables

NAMES = [f"202501{day:02d}00H_events.csv" for day in range(1, 5)]


def _raw(spark, listed):
    """Snapshot rows made up for the test: ``listed`` has (snapshot number, cells)."""
    schema = "snapshot string, file_id long, row_no long, " + ", ".join(f"{c} string" for c in LISTING_COLUMNS)
    return spark.createDataFrame([(NAMES[n], n, i, *[cells.get(c) for c in LISTING_COLUMNS])
                                  for i, (n, cells) in enumerate(listed)], schema)


def test_equal_rows_are_staged_once(spark, tmp_path):
    same, bad = {"id": "a", "latitude": "52.10"}, {"id": "b", "date": "2025-02-30"}
    listed = [(0, same), (1, same), (1, {"id": "a", "latitude": "52.1"}), (2, same), (2, bad), (2, {"id": "b"}),
              (3, {}), (3, {}), (3, {}), (0, {})]
    staged = loads.stage_listings(_raw(spark, listed), str(tmp_path / "staged"), NAMES)
    assert staged.counts == {NAMES[0]: (2, 0), NAMES[1]: (2, 0), NAMES[2]: (3, 1), NAMES[3]: (3, 0)}
    assert [staged.passes(s) for s in NAMES] == [True, True, False, True]
    rows = Counter((r["snapshot"], r["id"], r["latitude"]) for r in staged.all_rows().collect())
    assert rows == {(NAMES[0], "a", 52.1): 1, (NAMES[1], "a", 52.1): 2, (NAMES[2], "a", 52.1): 1, (NAMES[2], "b", None): 2,
                    (NAMES[0], None, None): 1, (NAMES[3], None, None): 3}
    seen, order = staged.sightings([NAMES[0], NAMES[1], NAMES[3]], "")
    assert order == NAMES
    assert {(r["id"], r["bits"], r["copies"]) for r in seen.collect()} == {("a", 0b1, 1), ("a", 0b10, 2)}


def test_a_replay_writes_a_listing_that_stays_the_same_once(spark, tmp_path):
    _raw(spark, [(n, {"id": "a", "name": "x"}) for n in range(4)]).write.parquet(
        tables.table_path(str(tmp_path), "listing_snapshots"))
    found = loads.replay_all(spark, str(tmp_path), work=str(tmp_path / "work"))
    assert [m["n_staged"] for m in found.metrics] == [1, 1, 1, 1]
    assert found.history().count() == 1
    assert spark.read.option("recursiveFileLookup", True).parquet(str(tmp_path / "work/staged")).count() == 1
