"""Reports over the type-2 history and its current (open) listings.

Current rows are history rows with ``is_current`` TRUE, repeats counted.  All
reports are grouped aggregations: partial aggregation runs before every
shuffle, and distinct counts shuffle on ``(group, id)`` first, so a city or
venue holding a large share of the rows is spread over many tasks.  Windows
only ever run over already aggregated rows (one per city and date, venue and
week, and so on).
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapmart.functions.dates import sunday_week
from snapmart.functions.geo import haversine_km
from snapmart.functions.text import normalize_text
from snapmart.operators.star import current_rows
from snapmart.schemas import LISTING_COLUMNS, VENUE_COLUMNS
from snapmart.sources import tables

def N():
    """count(*) of a group."""
    return F.count(F.lit(1))


def n_ids(col: str = "id"):
    return F.count_distinct(F.col(col))


# ---- DataFrame -> DataFrame reports --------------------------------------

def events_by_city_week(current: DataFrame) -> DataFrame:
    rows = current.select("city", "id", F.year("date").alias("year"),
                          sunday_week("date").alias("week"))
    return rows.groupBy("city", "year", "week").agg(N().alias("n_rows"), n_ids().alias("n_ids"))


def top_promoters(current: DataFrame, k: int = 10) -> DataFrame:
    per = (current.where(F.col("promotor_id").isNotNull())
           .groupBy("promotor_id")
           .agg(n_ids().alias("n_events"), F.count_distinct("venue").alias("n_venues")))
    order = [F.desc("n_events"), F.asc("promotor_id")]
    top = per.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "promotor_id", "n_events", "n_venues")


def events_per_day(current: DataFrame) -> DataFrame:
    return current.groupBy("date").agg(N().alias("n_rows"), n_ids().alias("n_ids"))


def events_by_country(current: DataFrame) -> DataFrame:
    return current.groupBy("country").agg(N().alias("n_rows"), n_ids().alias("n_ids"),
                                          F.count_distinct("city").alias("n_cities"))


def venue_rank_in_city(current: DataFrame) -> DataFrame:
    per = (current.where(F.col("city").isNotNull() & F.col("venue").isNotNull())
           .groupBy("city", "venue").agg(N().alias("n_events")))
    w = Window.partitionBy("city").orderBy(F.desc("n_events"))
    return per.withColumn("rank", F.dense_rank().over(w))


def busiest_days_per_city(current: DataFrame, k: int = 3) -> DataFrame:
    per = (current.where(F.col("city").isNotNull() & F.col("date").isNotNull())
           .groupBy("city", "date").agg(N().alias("n_events")))
    w = Window.partitionBy("city").orderBy(F.desc("n_events"), F.asc("date"))
    return (per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("city", "rank", "date", "n_events"))


def start_hour_distribution(current: DataFrame) -> DataFrame:
    hour = F.substring("time", 1, 2).try_cast("int")
    return current.select(hour.alias("hour")).groupBy("hour").agg(N().alias("n_rows"))


def promoter_share_by_city(current: DataFrame) -> DataFrame:
    per = (current.where(F.col("city").isNotNull())
           .groupBy("city", "promotor_id").agg(N().alias("n_rows")))
    city_total = F.sum("n_rows").over(Window.partitionBy("city"))
    return per.withColumn("share", F.col("n_rows") / city_total)


def venue_week_over_week(current: DataFrame) -> DataFrame:
    per = (current.where(F.col("venue").isNotNull() & F.col("date").isNotNull())
           .select("venue", F.year("date").alias("year"), sunday_week("date").alias("week"))
           .groupBy("venue", "year", "week").agg(N().alias("n_events")))
    prev = F.lag("n_events").over(Window.partitionBy("venue").orderBy("year", "week"))
    return (per.withColumn("prev_events", prev)
            .withColumn("change", F.col("n_events") - F.col("prev_events")))


def listing_rollup(current: DataFrame) -> DataFrame:
    agg = (current.rollup("country", "city", "venue")
           .agg(N().alias("n_rows"), n_ids().alias("n_ids"),
                F.grouping_id("country", "city", "venue").alias("_g")))
    level = (F.when(F.col("_g") == 0, "venue").when(F.col("_g") == 1, "city")
             .when(F.col("_g") == 3, "country").otherwise("total"))
    return agg.select(level.alias("level"), "country", "city", "venue", "n_rows", "n_ids")


def venue_name_conflicts(current: DataFrame) -> DataFrame:
    rows = current.where(F.col("venue").isNotNull())
    per = rows.groupBy("venue").agg(
        F.count_distinct(F.struct(*VENUE_COLUMNS)).alias("n_records"),
        F.count_distinct("city").alias("n_cities"), N().alias("n_rows"))
    return (per.where(F.col("n_records") >= 2)
            .withColumn("extra_fact_rows", F.col("n_rows") * (F.col("n_records") - 1)))


def event_duplicate_clusters(current: DataFrame) -> DataFrame:
    rows = (current.where(F.col("id").isNotNull() & F.col("name").isNotNull()
                          & F.col("venue").isNotNull() & F.col("date").isNotNull())
            .select(normalize_text("name").alias("title"), normalize_text("venue").alias("venue"),
                    "date", "time", "id")
            .distinct())
    groups = rows.groupBy("title", "venue", "date", "time").agg(
        F.array_sort(F.collect_list("id")).alias("ids"), N().alias("n_ids"))
    return groups.where(F.col("n_ids") >= 2)


def events_near_point(current: DataFrame, lat: float = 52.370, lon: float = 4.890,
                      radius_km: float = 5.0) -> DataFrame:
    # bounding box in degrees first: a plain range predicate on the latitude
    # column reaches the Parquet scan; the exact distance is then tested
    box = radius_km / 111.0 + 0.01
    rows = current.where(F.col("latitude").between(lat - box, lat + box)
                         & F.col("longitude").isNotNull())
    dist = haversine_km(F.lit(lat), F.lit(lon), F.col("latitude"), F.col("longitude"))
    return (rows.select("id", "name", "venue", "date", dist.alias("distance_km"))
            .where(F.col("distance_km") <= radius_km))


def upcoming_event_count(current: DataFrame, as_of: date = date(2025, 2, 28),
                         country: str = "Netherlands", days: int = 30) -> DataFrame:
    start = F.lit(as_of)
    rows = current.where((F.col("country") == country) & (F.col("date") >= start)
                         & (F.col("date") < F.date_add(start, days)))
    return rows.agg(n_ids().alias("n_events"))


def history_as_of(history: DataFrame, t: datetime) -> DataFrame:
    ts = F.lit(t).cast("timestamp")
    valid = (F.col("effective_start_date") <= ts) & (
        F.col("effective_end_date").isNull() | (ts < F.col("effective_end_date")))
    return history.where(valid).select(*LISTING_COLUMNS, "effective_start_date")


def version_counts(history: DataFrame) -> DataFrame:
    return (history.where(F.col("id").isNotNull()).groupBy("id")
            .agg(N().alias("n_versions"),
                 F.count(F.when(F.col("is_current"), 1)).alias("n_open"),
                 F.min("effective_start_date").alias("first_start"),
                 F.max("effective_start_date").alias("last_start")))


def history_integrity_check(history: DataFrame) -> DataFrame:
    several = (history.where(F.col("is_current") & F.col("id").isNotNull())
               .groupBy("id").agg(N().alias("_open")).where(F.col("_open") >= 2)
               .select("id", F.lit(True).alias("_several")))
    keyed = history.where(F.col("id").isNotNull()).join(several, "id", "left")
    rows = keyed.unionByName(history.where(F.col("id").isNull())
                             .withColumn("_several", F.lit(None).cast("boolean")))
    rules = {
        "open_with_end": F.col("is_current") & F.col("effective_end_date").isNotNull(),
        "closed_without_end": ~F.col("is_current") & F.col("effective_end_date").isNull(),
        "end_before_start": F.col("effective_end_date") < F.col("effective_start_date"),
        "several_open": F.col("is_current") & F.coalesce(F.col("_several"), F.lit(False)),
        "null_id": F.col("id").isNull(),
    }
    aggs = []
    for name, cond in rules.items():
        flag = F.coalesce(cond, F.lit(False))
        aggs += [F.count(F.when(flag, 1)).alias(f"{name}__rows"),
                 F.count_distinct(F.when(flag, F.col("id"))).alias(f"{name}__ids")]
    wide = rows.agg(*aggs)
    stack = ", ".join(f"'{n}', `{n}__rows`, `{n}__ids`" for n in rules)
    return wide.selectExpr(f"stack({len(rules)}, {stack}) as (rule, n_rows, n_ids)")


def history_load_audit(history: DataFrame) -> DataFrame:
    opened = history.groupBy(F.col("effective_start_date").alias("load_ts")).agg(
        N().alias("n_opened"), F.count(F.when(F.col("id").isNull(), 1)).alias("n_null_id_opened"))
    closed = (history.where(F.col("effective_end_date").isNotNull())
              .groupBy(F.col("effective_end_date").alias("load_ts")).agg(N().alias("n_closed")))
    both = opened.join(closed, "load_ts", "full")
    return both.select("load_ts", F.coalesce("n_opened", F.lit(0)).alias("n_opened"),
                       F.coalesce("n_closed", F.lit(0)).alias("n_closed"),
                       F.coalesce("n_null_id_opened", F.lit(0)).alias("n_null_id_opened"))


# ---- (spark, root) entry points -----------------------------------------

def _current(spark, root) -> DataFrame:
    return current_rows(tables.history(spark, root))


def run_current_listings(spark: SparkSession, root: str) -> DataFrame:
    """The open version of every listing, as dashboards read it."""
    return _current(spark, root)


def run_events_by_city_week(spark: SparkSession, root: str) -> DataFrame:
    """Current listings and distinct events per city, year and Sunday week."""
    return events_by_city_week(_current(spark, root))


def run_top_promoters(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Promoters with the most distinct current events."""
    return top_promoters(_current(spark, root), k)


def run_events_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Current listings and distinct events per event date."""
    return events_per_day(_current(spark, root))


def run_events_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Current listings, events and cities per venue country."""
    return events_by_country(_current(spark, root))


def run_venue_rank_in_city(spark: SparkSession, root: str) -> DataFrame:
    """Dense rank of venues within their city by current listings."""
    return venue_rank_in_city(_current(spark, root))


def run_busiest_days_per_city(spark: SparkSession, root: str) -> DataFrame:
    """The three dates with most current listings in each city."""
    return busiest_days_per_city(_current(spark, root))


def run_start_hour_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Current listings per local start hour."""
    return start_hour_distribution(_current(spark, root))


def run_promoter_share_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Share of each city's current listings held by each promoter."""
    return promoter_share_by_city(_current(spark, root))


def run_venue_week_over_week(spark: SparkSession, root: str) -> DataFrame:
    """Per venue and week, current listings and the change from the previous listed week."""
    return venue_week_over_week(_current(spark, root))


def run_listing_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Current listings at venue, city, country and total level."""
    return listing_rollup(_current(spark, root))


def run_venue_name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Venue names standing for several venue records among current listings."""
    return venue_name_conflicts(_current(spark, root))


def run_event_duplicate_clusters(spark: SparkSession, root: str) -> DataFrame:
    """One show listed under several ids (same normalised title, venue, date, time)."""
    return event_duplicate_clusters(_current(spark, root))


def run_events_near_point(spark: SparkSession, root: str, lat: float = 52.370,
                          lon: float = 4.890, radius_km: float = 5.0) -> DataFrame:
    """Current listings within ``radius_km`` of a point."""
    return events_near_point(_current(spark, root), lat, lon, radius_km)


def run_upcoming_event_count(spark: SparkSession, root: str, as_of: date = date(2025, 2, 28),
                             country: str = "Netherlands", days: int = 30) -> DataFrame:
    """Distinct current events of a country in the ``days`` from ``as_of``."""
    return upcoming_event_count(_current(spark, root), as_of, country, days)


def run_history_as_of(spark: SparkSession, root: str,
                      t: datetime = datetime(2025, 2, 20, tzinfo=timezone.utc)) -> DataFrame:
    """Listing versions valid at instant ``t``."""
    return history_as_of(tables.history(spark, root), t)


def run_version_counts(spark: SparkSession, root: str) -> DataFrame:
    """Versions, open versions and first and last start per event id."""
    return version_counts(tables.history(spark, root))


def run_history_integrity_check(spark: SparkSession, root: str) -> DataFrame:
    """Rows and ids breaking each type-2 invariant."""
    return history_integrity_check(tables.history(spark, root))


def run_history_load_audit(spark: SparkSession, root: str) -> DataFrame:
    """Versions opened and closed per load time."""
    return history_load_audit(tables.history(spark, root))
