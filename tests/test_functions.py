"""Scalar rules: Sunday weeks, typing, text normalisation, distance."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from snapmart.functions.dates import snapshot_load_ts, sunday_week
from snapmart.functions.text import normalize_text
from snapmart.functions.typing import type_listing
from snapmart.schemas import LISTING_COLUMNS

WEEKS = [("2023-01-01", 1), ("2023-12-31", 53), ("2025-01-04", 0), ("2025-01-05", 1),
         ("2025-04-05", 13), ("2025-12-31", 52)]


def test_sunday_week(spark):
    df = spark.createDataFrame([(d,) for d, _ in WEEKS], "d string")
    got = [r[0] for r in df.select(sunday_week(F.to_date("d"))).collect()]
    assert got == [w for _, w in WEEKS]


def test_sunday_week_matches_strftime_over_many_years(spark):
    df = spark.range(0, 365 * 40).select(F.date_add(F.lit(dt.date(1995, 1, 1)), F.col("id").cast("int")).alias("d"))
    rows = df.select("d", sunday_week("d").alias("w")).collect()
    assert all(int(r["d"].strftime("%U")) == r["w"] for r in rows)


def _row(**cells):
    return tuple(cells.get(c) for c in LISTING_COLUMNS)


CELLS = [
    ("date", "2025-03-01", True), ("date", "2025-02-30", False), ("date", "2025-03", False),
    ("date", "2025-3-01", False), ("time", "20:00:00", True), ("time", "24:00:00", False),
    ("time", "20:00 uur", False), ("time", "TBA", False), ("datetime", "2025-03-01T19:00:00Z", True),
    ("datetime", "2025-03-01 19:00:00", False), ("latitude", "52.37", True), ("latitude", "-4", True),
    ("latitude", "52,37", False), ("latitude", ".5", False), ("longitude", "+4.9", True),
    ("longitude", "4.", False), ("name", "  anything , \"goes\" ", True),
]


@pytest.mark.parametrize("column,value,ok", CELLS)
def test_typing_rules(spark, column, value, ok):
    df = spark.createDataFrame([_row(**{column: value})], ", ".join(f"{c} string" for c in LISTING_COLUMNS))
    row = type_listing(df).first()
    assert (len(row["bad_columns"]) == 0) == ok
    if ok and column == "datetime":
        assert row["datetime"] == dt.datetime(2025, 3, 1, 19, 0)
    if column == "name":
        assert row["name"] == value


def test_snapshot_load_time(spark):
    df = spark.createDataFrame([("2025032012H_events.csv",)], "s string")
    assert df.select(snapshot_load_ts("s")).first()[0] == dt.datetime(2025, 3, 20, 12, 0)


def test_normalize_text(spark):
    df = spark.createDataFrame([("  Grand \t Harbour  ARENA ",)], "s string")
    assert df.select(normalize_text("s")).first()[0] == "grand harbour arena"
