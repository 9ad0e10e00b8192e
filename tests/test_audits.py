"""Landing reconciliation, history repair, star tests and competing events."""

from datetime import date, datetime

import pytest

from compare import diff
from snapmart.operators.repair import repair
from snapmart.plans.history_reports import history_integrity_check
from snapmart.schemas import HISTORY_SCHEMA


def _history(spark, rows):
    """History rows made up for the test: id, name, start, end, current."""
    values = {"id": 0, "name": 1, "effective_start_date": 2, "effective_end_date": 3, "is_current": 4}
    return spark.createDataFrame([tuple(r[values[c]] if c in values else None for c in HISTORY_SCHEMA.fieldNames())
                                  for r in rows], HISTORY_SCHEMA)


def test_repair_joins_repeats_overlaps_and_gaps(spark):
    def day(n):
        return datetime(2025, 1, n)
    rows = [("a", "A", day(1), day(3), False), ("a", "A", day(1), None, True), ("a", "A", day(2), day(9), False),
            ("a", "B", day(5), day(4), False), ("a", None, day(7), day(6), False),
            ("b", "B", day(1), day(2), False), ("b", "B", day(4), None, True), ("b", "B", day(4), None, True),
            (None, "lost", day(1), None, True)]
    repaired = repair(_history(spark, rows))
    got = {(r["id"], r["name"], r["effective_start_date"].day, r["effective_end_date"] and
            r["effective_end_date"].day, r["is_current"]) for r in repaired.collect()}
    assert got == {("a", "A", 1, 5, False), ("a", "B", 5, 7, False), ("a", None, 7, 7, False),
                   ("b", "B", 1, None, True)}
    assert history_integrity_check(repaired).where("n_rows > 0").count() == 0
    assert repair(repaired).exceptAll(repaired).count() == 0 == repaired.exceptAll(repair(repaired)).count()
