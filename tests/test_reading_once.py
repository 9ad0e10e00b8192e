"""Each cell is parsed once, and each column profiled by itself."""

import re

from snapmart.functions.typing import type_listing
from snapmart.plans import loads
from snapmart.schemas import LISTING_COLUMNS


def _rows(spark, *cells):
    """Snapshot rows made up for the test; a row names only the cells that it fills."""
    schema = "snapshot string, file_id long, row_no long, " + ", ".join(f"{c} string" for c in LISTING_COLUMNS)
    return spark.createDataFrame([("2025010100H_events.csv", 1, n, *[row.get(c) for c in LISTING_COLUMNS])
                                  for n, row in enumerate(cells)], schema)


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_a_cell_is_parsed_once(spark):
    rows = _rows(spark, {"date": "2025-02-28", "datetime": "2025-02-28T20:00:00Z", "latitude": "52.1"},
                 {"date": "2025-02-29", "time": "24:00:00", "datetime": "2025-02-28T20:61:00Z", "longitude": "x"})
    typed = type_listing(rows, keep=["row_no"])
    assert {r["row_no"]: r["bad_columns"] for r in typed.collect()} == {
        0: [], 1: ["date", "time", "datetime", "longitude"]}
    assert len(re.findall(r"RLIKE\(date#", _plan(typed))) == 1


def test_staged_rows_get_their_key_when_they_are_merged(spark, tmp_path):
    staged = loads.stage(_rows(spark, {"id": "a"}, {"id": "a"}, {}), str(tmp_path / "staged"))
    assert "_rk" not in spark.read.parquet(staged.path).columns
    rows = staged.rows("2025010100H_events.csv").collect()
    assert len({r["_rk"] for r in rows}) == 3
