"""Star schema: event and venue dimensions and the event fact.

The dimensions hold the distinct current tuples of their columns, keyed 1..N.
The fact joins each current listing to ``dim_event`` by id and to
``dim_venue`` by venue name only (``venue_match="name"``, the dashboard's
historical behaviour, where a name with several venue records multiplies
rows) or on all seven venue columns, NULLs equal (``venue_match="all"``).

Rows with a NULL id or venue never match and are routed around the joins so
the NULL key does not pile up in one shuffle partition.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart.operators.keys import read_keyed, write_keyed
from snapmart.schemas import EVENT_COLUMNS, LISTING_COLUMNS, VENUE_COLUMNS
from snapmart.session import path_exists


def current_rows(history: DataFrame) -> DataFrame:
    """Open versions: history rows with ``is_current`` TRUE, repeats kept."""
    return history.where(F.col("is_current")).select(*LISTING_COLUMNS)


def dimension(current: DataFrame, columns: list[str], required: str,
              key: str, path: str) -> DataFrame:
    """Distinct ``columns`` tuples of rows whose ``required`` is not NULL, keyed 1..N.

    Sorted files keep the keys of one history alike when it is built again.
    """
    rows = current.where(F.col(required).isNotNull()).select(*columns).distinct().sortWithinPartitions(*columns)
    return write_keyed(rows, key, path)


def keep_keys(known: DataFrame, current: DataFrame, columns: list[str], required: str,
              key: str, path: str) -> DataFrame:
    """Every member a dimension ever had, with its ``key`` and whether it is ``listed`` now.

    ``known`` holds the members so far.  They keep their keys, also while they aren't
    listed; new ones are numbered on from the greatest key.
    """
    listed = current.where(F.col(required).isNotNull()).select(
        F.lit(None).cast("long").alias(key), *columns, F.lit(True).alias("listed"))
    members = known.select(key, *columns, F.lit(False).alias("listed")).unionByName(listed).groupBy(*columns).agg(
        F.max(key).alias(key), F.max("listed").alias("listed"))
    members.write.mode("overwrite").parquet(f"{path}/members")
    members = current.sparkSession.read.parquet(f"{path}/members")
    last = members.agg(F.max(key)).first()[0] or 0
    fresh = write_keyed(members.where(F.col(key).isNull()).select(*columns), "_nth", f"{path}/fresh")
    fresh = fresh.select((F.col("_nth") + last).alias(key), *columns, F.lit(True).alias("listed"))
    return members.where(F.col(key).isNotNull()).unionByName(fresh).select(key, *columns, "listed")


def dim_event(current: DataFrame, path: str) -> DataFrame:
    return dimension(current, EVENT_COLUMNS, "id", "event_sk", path)


def dim_venue(current: DataFrame, path: str) -> DataFrame:
    return dimension(current, VENUE_COLUMNS, "venue", "venue_sk", path)


def _attach(rows: DataFrame, dim: DataFrame, on: list[str], key: str,
            guard: str, salt: int = 1) -> DataFrame:
    """Left-join ``dim``'s ``key`` onto ``rows``; rows with NULL ``guard`` skip the join.

    With ``salt`` > 1 each row picks one of ``salt`` buckets from a hash of its
    own values and the dimension rows are repeated once per bucket, so a join
    key carried by a large share of the rows is spread over ``salt`` tasks.
    The dimension side is small (one row per distinct tuple), so repeating it
    costs little; every row still meets each of its matches exactly once.
    """
    null_side = rows.where(F.col(guard).isNull()).withColumn(key, F.lit(None).cast("long"))
    keyed = rows.where(F.col(guard).isNotNull())
    d = dim.select(key, *[F.col(c).alias(f"_d_{c}") for c in on])
    if salt > 1:
        keyed = keyed.withColumn("_salt", F.pmod(F.xxhash64(*rows.columns), F.lit(salt)))
        d = d.withColumn("_d_salt", F.explode(F.sequence(F.lit(0).cast("long"),
                                                         F.lit(salt - 1).cast("long"))))
    cond = reduce(lambda a, b: a & b,
                  [keyed[c].eqNullSafe(d[f"_d_{c}"]) if c != guard else keyed[c] == d[f"_d_{c}"]
                   for c in on] + ([keyed["_salt"] == d["_d_salt"]] if salt > 1 else []))
    joined = keyed.join(d, cond, "left").drop(*[f"_d_{c}" for c in on])
    if salt > 1:
        joined = joined.drop("_salt", "_d_salt")
    return joined.unionByName(null_side)


VENUE_SALT = 16


def fact_rows(current: DataFrame, dim_e: DataFrame, dim_v: DataFrame,
              venue_match: str = "name") -> DataFrame:
    """Fact rows before numbering: ``event_sk, venue_sk, promotor_name``.

    The venue join is salted: one venue can carry a large share of the
    listings.  Ids are spread evenly and need no salt.
    """
    if venue_match not in ("name", "all"):
        raise ValueError("venue_match must be 'name' or 'all'")
    venue_on = ["venue"] if venue_match == "name" else VENUE_COLUMNS
    rows = current.select("id", *VENUE_COLUMNS, "promotor_id")
    rows = _attach(rows, dim_e, ["id"], "event_sk", "id")
    rows = _attach(rows, dim_v, venue_on, "venue_sk", "venue", salt=VENUE_SALT)
    return rows.select("event_sk", "venue_sk", F.col("promotor_id").alias("promotor_name"))


def fct_events(current: DataFrame, dim_e: DataFrame, dim_v: DataFrame, path: str,
               venue_match: str = "name") -> DataFrame:
    """The event fact keyed by ``fct_event_sk`` 1..N."""
    return write_keyed(fact_rows(current, dim_e, dim_v, venue_match), "fct_event_sk", path)


@dataclass
class Star:
    dim_event: DataFrame
    dim_venue: DataFrame
    fct_events: DataFrame

    def joined(self) -> DataFrame:
        """Fact rows with their dimension rows in place of the keys."""
        return (self.fct_events
                .join(self.dim_event, "event_sk", "left")
                .join(self.dim_venue, "venue_sk", "left")
                .select(*EVENT_COLUMNS, *VENUE_COLUMNS, "promotor_name"))

    def with_venues(self) -> DataFrame:
        """Fact rows with their venue row (the venue dashboard's join)."""
        return self.fct_events.join(self.dim_venue, "venue_sk", "left")

    def with_events(self) -> DataFrame:
        """Fact rows with their event row (the weekly dashboard's join)."""
        return self.fct_events.join(self.dim_event, "event_sk", "left")


DIMENSIONS = {"dim_event": (EVENT_COLUMNS, "id", "event_sk"), "dim_venue": (VENUE_COLUMNS, "venue", "venue_sk")}


def update_star(history: DataFrame, before: str, path: str, venue_match: str = "name") -> Star:
    """Build the star of ``history`` under ``path`` with the keys of the one under ``before``.

    Members that left are kept aside (``retired``), so that they get their key back
    when they return.
    """
    spark, current, dims = history.sparkSession, current_rows(history), {}
    for name, (columns, required, key) in DIMENSIONS.items():
        known = read_keyed(spark, key, f"{before}/{name}")
        if path_exists(spark, f"{before}/retired/{name}"):
            known = known.unionByName(spark.read.parquet(f"{before}/retired/{name}"))
        members = keep_keys(known, current, columns, required, key, f"{path}/_stage/{name}")
        members.where("listed").drop("listed").write.mode("overwrite").parquet(f"{path}/{name}")
        members.where("NOT listed").drop("listed").write.mode("overwrite").parquet(f"{path}/retired/{name}")
        dims[name] = spark.read.parquet(f"{path}/{name}")
    fct = fct_events(current, dims["dim_event"], dims["dim_venue"], f"{path}/fct_events", venue_match)
    return Star(dims["dim_event"], dims["dim_venue"], fct)


def read_star(spark: SparkSession, path: str) -> Star:
    """The star written under ``path``, with its keys."""
    dims = {name: read_keyed(spark, key, f"{path}/{name}") for name, (_, _, key) in DIMENSIONS.items()}
    return Star(**dims, fct_events=read_keyed(spark, "fct_event_sk", f"{path}/fct_events"))


def build_star(history: DataFrame, path: str, venue_match: str = "name") -> Star:
    """Rebuild both dimensions, then the fact, from one history version.

    Each table is written once, under ``path`` (``dim_event``, ``dim_venue``,
    ``fct_events``); the returned frames read those files.
    """
    current = current_rows(history)
    de, dv = dim_event(current, f"{path}/dim_event"), dim_venue(current, f"{path}/dim_venue")
    return Star(de, dv, fct_events(current, de, dv, f"{path}/fct_events", venue_match))
