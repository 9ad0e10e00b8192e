"""Venue entity resolution: records that denote one place, clustered.

Records are the distinct ``(venue, city, postal_code, latitude, longitude)``
tuples of passing snapshot rows.  Two records link when their normalised
venue and city names are equal, or when their normalised postal codes are
equal and both coordinates lie within 0.0005 degrees.  Clusters are the
connected components of the links.

Links never enumerate all pairs of a group: records sharing a name key are
linked to that key's least record (a star), records at the same postal code
and point likewise, and only distinct points of one postal code in
neighbouring 0.0005-degree grid cells are compared pairwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart.functions.text import normalize_text
from snapmart.operators.components import connected_components
from snapmart.operators.snapshots import passing_rows
from snapmart.session import checkpoint_root, prepare
from snapmart.sources import tables

RECORD = ["venue", "city", "postal_code", "latitude", "longitude"]
TOLERANCE = 0.0005


def _star_edges(records: DataFrame, key: list) -> DataFrame:
    """Edges from every record to the least record sharing ``key``."""
    grouped = records.groupBy(*key).agg(F.min("node").alias("_root"))
    return (records.join(grouped, [k for k in key])
            .where(F.col("node") != F.col("_root"))
            .select(F.col("node").alias("src"), F.col("_root").alias("dst")))


def resolve(passing: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    rows = passing.where(F.col("venue").isNotNull())
    counts = rows.groupBy(*RECORD).agg(F.count(F.lit(1)).alias("n_rows"))
    records = counts.withColumn("node", F.to_json(F.struct(*RECORD))).select(
        "node", *RECORD, "n_rows",
        normalize_text("venue").alias("_nv"), normalize_text("city").alias("_nc"),
        F.upper(F.regexp_replace("postal_code", " ", "")).alias("_pc"))
    by_name = _star_edges(records.where(F.col("_nc").isNotNull()), ["_nv", "_nc"])
    located = records.where(F.col("_pc").isNotNull() & F.col("latitude").isNotNull()
                            & F.col("longitude").isNotNull())
    by_point = _star_edges(located, ["_pc", "latitude", "longitude"])
    points = (located.groupBy("_pc", "latitude", "longitude").agg(F.min("node").alias("node"))
              .withColumn("_gx", F.floor(F.col("latitude") / tolerance))
              .withColumn("_gy", F.floor(F.col("longitude") / tolerance)))
    shifted = points.select(
        F.col("node").alias("_other"), "_pc", F.col("latitude").alias("_lat"),
        F.col("longitude").alias("_lon"),
        F.explode(F.array(*[F.struct((F.col("_gx") + dx).alias("_gx"), (F.col("_gy") + dy).alias("_gy"))
                            for dx in (-1, 0, 1) for dy in (-1, 0, 1)])).alias("_cell"))
    shifted = shifted.select("_other", "_pc", "_lat", "_lon", "_cell._gx", "_cell._gy")
    near = (points.join(shifted, ["_pc", "_gx", "_gy"])
            .where((F.col("node") < F.col("_other"))
                   & (F.abs(F.col("latitude") - F.col("_lat")) <= tolerance)
                   & (F.abs(F.col("longitude") - F.col("_lon")) <= tolerance))
            .select(F.col("node").alias("src"), F.col("_other").alias("dst")))
    edges = by_name.unionByName(by_point).unionByName(near)
    labels = connected_components(records.select("node"), edges)
    clustered = records.join(labels, "node")
    size = clustered.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    text = (clustered.groupBy("component", "venue").agg(F.sum("n_rows").alias("_n"))
            .groupBy("component").agg(F.min(F.struct((-F.col("_n")).alias("_k"), "venue"))
                                      .alias("_best"))
            .select("component", F.col("_best.venue").alias("canonical_venue")))
    return (clustered.join(size, "component").join(text, "component")
            .select(*RECORD, "cluster_size", "canonical_venue"))


def run_venue_entity_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Cluster venue records that denote one place."""
    prepare(spark)
    checkpoint_root(spark)
    return resolve(passing_rows(tables.snapshots(spark, root)))
