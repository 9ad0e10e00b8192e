"""Read the input tables of the warehouse from a folder of Parquet files.

Every table is one Parquet dataset ``<root>/<name>.parquet``.  Reads go through
``spark.read.parquet`` so filters and column selections reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapmart.session import prepare

TABLES = ("landed_files", "listing_pages", "listing_snapshots", "event_history")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` below ``root``."""
    prepare(spark)
    return spark.read.parquet(table_path(root, name))


def history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "event_history")


def snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "listing_snapshots")


def landed_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landed_files")


def pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "listing_pages")
