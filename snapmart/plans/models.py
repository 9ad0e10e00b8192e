"""Questions about the future: withdrawals and listing volume.

- ``withdrawal_model``: a logistic regression (Spark ML, trained on the
  cluster) learns from past snapshots which listed events vanish before
  their date, and scores the events listed in the latest snapshot.
- ``listing_volume_forecast``: per city, a least-squares trend through the
  weekly average of listings per snapshot, extended over the coming weeks.
  The fit is a grouped aggregation of sums, so it needs no per-city task.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapmart.functions.dates import snapshot_day, snapshot_load_ts
from snapmart.operators.snapshots import passing_rows, row_signature
from snapmart.session import prepare, work_root
from snapmart.sources import tables

# ---- withdrawals ------------------------------------------------------------

FEATURES = ["days_to_event", "n_seen", "n_versions", "first_lead", "no_promoter",
            "no_time", "no_datetime", "title_length", "upper_title", "venue_share"]


def _earlier_versions(rows: DataFrame, history: DataFrame) -> DataFrame:
    """Per id, how many versions the history opened before the id's first snapshot, and when the first."""
    first = rows.groupBy("id").agg(F.min(snapshot_load_ts("snapshot")).alias("_first"))
    return (history.select("id", "effective_start_date").join(first, "id")
            .where(F.col("effective_start_date") < F.col("_first")).groupBy("id")
            .agg(F.count(F.lit(1)).alias("_before"), F.to_date(F.min("effective_start_date")).alias("_since")))


def listing_examples(passing: DataFrame, history: DataFrame) -> DataFrame:
    """One row per (snapshot, id) of a dated event listed before its date, with features.

    Features only use rows up to that snapshot, and versions that ``history`` opened
    before the id's first one.  ``label`` is 1 when the id
    vanished from the feed before its date, 0 when it stayed listed until its
    date, NULL while the outcome is unknown (still listed in the last snapshot).
    """
    rows = passing.where(F.col("id").isNotNull())
    per = rows.groupBy("snapshot", "id").agg(
        F.max("date").alias("date"), F.max(F.col("promotor_id").isNotNull()).alias("_promoter"),
        F.max(F.col("time").isNotNull()).alias("_time"), F.max(F.col("datetime").isNotNull()).alias("_datetime"),
        F.max(F.length("name")).alias("title_length"),
        F.max((F.col("name") == F.upper("name")).cast("int")).alias("upper_title"),
        F.first("venue").alias("venue"),
        F.min(row_signature()).alias("_sig"))
    # Versions are only told apart below, so a hash of the text goes through the next shuffles.
    per = per.withColumn("_sig", F.xxhash64("_sig")).join(_earlier_versions(rows, history), "id", "left")
    w = Window.partitionBy("id").orderBy("snapshot")
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    day = snapshot_day("snapshot")
    per = (per.withColumn("n_seen", F.count(F.lit(1)).over(upto))
           .withColumn("_changed", F.coalesce((F.lag("_sig").over(w) != F.col("_sig")).cast("int"), F.lit(0)))
           .withColumn("n_versions", F.sum("_changed").over(upto) + 1 + F.coalesce("_before", F.lit(0)))
           .withColumn("first_lead", F.first(F.datediff("date", F.coalesce("_since", day))).over(upto))
           .withColumn("days_to_event", F.datediff("date", day))
           .withColumn("_last", F.max("snapshot").over(Window.partitionBy("id"))))
    # The venue's share of all rows up to and including each snapshot; totals are one row per snapshot.
    upto_venue = Window.partitionBy("venue").orderBy("snapshot")
    totals = (rows.groupBy("snapshot").agg(F.count(F.lit(1)).alias("_all"))
              .withColumn("_all", F.sum("_all").over(Window.orderBy("snapshot"))))
    shares = (rows.groupBy("venue", "snapshot").agg(F.count(F.lit(1)).alias("_own"))
              .withColumn("_own", F.sum("_own").over(upto_venue)).join(totals, "snapshot")
              .select("venue", "snapshot", (F.col("_own") / F.col("_all")).alias("venue_share")))
    names = passing.select("snapshot").distinct()
    # one row per snapshot name: a small side, and a window over a handful of rows
    seq = names.withColumn("_next", F.lead("snapshot").over(Window.orderBy("snapshot")))
    final = names.agg(F.max("snapshot")).first()[0]
    ex = (per.join(shares, ["venue", "snapshot"], "left")
          .join(F.broadcast(seq.select(F.col("snapshot").alias("_last"), "_next")), "_last", "left")
          .withColumn("_final", F.lit(final)))
    gone = F.col("_next").isNotNull() & (F.col("date") >= snapshot_day("_next"))
    label = (F.when(F.col("_last") == F.col("_final"), F.lit(None).cast("double"))
             .when(gone, 1.0).otherwise(0.0))
    def num(c):  # a missing value (NULL title, first listing undated) counts as 0
        return F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)

    return (ex.where(F.col("date").isNotNull() & (F.col("days_to_event") >= 0))
            .select("snapshot", "id", "date", label.alias("label"), "_last", "_final",
                    num("days_to_event"), num("n_seen"), num("n_versions"), num("first_lead"),
                    (~F.col("_promoter")).cast("double").alias("no_promoter"),
                    (~F.col("_time")).cast("double").alias("no_time"),
                    (~F.col("_datetime")).cast("double").alias("no_datetime"),
                    num("title_length"), num("upper_title"), num("venue_share")))


def withdrawal_pipeline() -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="_raw", handleInvalid="keep"),
        StandardScaler(inputCol="_raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])


def fit_withdrawal(known: DataFrame, path: str) -> PipelineModel:
    """Fit on labelled examples, save the model to ``path`` and load it back.

    The reloaded model carries no training summary, which would tie it to the
    session that trained it.
    """
    withdrawal_pipeline().fit(known).write().overwrite().save(path)
    return PipelineModel.load(path)


def withdrawal_model(passing: DataFrame, history: DataFrame, path: str | None = None):
    """Fit on examples with a known outcome; score the latest snapshot's events."""
    work = work_root(passing.sparkSession, "withdrawal")
    # Fitting reads the examples several times and scoring once more, so they are written once.
    listing_examples(passing, history).write.parquet(f"{work}/examples")
    examples = passing.sparkSession.read.parquet(f"{work}/examples")
    known = examples.where(F.col("label").isNotNull())
    model = fit_withdrawal(known, path or f"{work}/model")
    now = examples.where(F.col("snapshot") == F.col("_final"))
    scored = model.transform(now)
    from pyspark.ml.functions import vector_to_array
    prob = vector_to_array(F.col("probability"))[1]
    return model, scored.select("id", F.col("snapshot").alias("listed_in"), "date",
                                prob.alias("p_withdraw"),
                                (F.col("prediction") == 1.0).alias("predicted_withdrawal"))


def run_withdrawal_model(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each currently listed event vanishes before its date."""
    prepare(spark)
    _, scored = withdrawal_model(passing_rows(tables.snapshots(spark, root)), tables.history(spark, root))
    return scored


# ---- volume forecast ----------------------------------------------------------

def weekly_volume(passing: DataFrame) -> DataFrame:
    """Per city and week (starting Sunday) of snapshot date: mean listings per snapshot."""
    day = snapshot_day("snapshot")
    week = F.date_sub(day, F.dayofweek(day) - 1)
    per_snapshot = (passing.where(F.col("city").isNotNull())
                    .groupBy("city", "snapshot").agg(F.count(F.lit(1)).alias("_n"))
                    .withColumn("week_start", week))
    return per_snapshot.groupBy("city", "week_start").agg(F.avg("_n").alias("listings"))


def trend_forecast(weekly: DataFrame, weeks_ahead: int = 4) -> DataFrame:
    """Least-squares line per city through (week, listings), for the weeks after the latest one.

    A city's line starts with its first week; later weeks of the feed without
    the city count as 0 listings.  Weeks in which no city was listed are no data.
    """
    origin = F.lit("1970-01-04").cast("date")  # a Sunday
    x = (F.datediff("week_start", origin) / 7).cast("double")
    pts = weekly.select("city", x.alias("x"), F.col("listings").alias("y"))
    # Sums over each week and all later ones, one row per week.
    later = Window.orderBy(F.desc("x"))
    weeks = pts.select("x").distinct().select(
        "x", F.count(F.lit(1)).over(later).alias("n_weeks"), F.sum("x").over(later).alias("sx"),
        F.sum(F.col("x") * F.col("x")).over(later).alias("sxx"), F.max("x").over(later).alias("last_x"))
    fit = pts.groupBy("city").agg(
        F.min("x").alias("x"), F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("y")).alias("sxy")).join(weeks, "x")
    denom = F.col("n_weeks") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom != 0, (F.col("n_weeks") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom
                   ).otherwise(F.lit(0.0))
    fit = fit.withColumn("slope", slope).withColumn(
        "intercept", (F.col("sy") - F.col("slope") * F.col("sx")) / F.col("n_weeks"))
    ahead = fit.withColumn("h", F.explode(F.sequence(F.lit(1), F.lit(weeks_ahead))))
    fx = F.col("last_x") + F.col("h")
    return ahead.select(
        "city", F.date_add(origin, (fx * 7).cast("int")).alias("week_start"),
        F.greatest(F.lit(0.0), F.col("intercept") + F.col("slope") * fx).alias("forecast_listings"),
        "n_weeks", "slope")


def run_listing_volume_forecast(spark: SparkSession, root: str, weeks_ahead: int = 4) -> DataFrame:
    """Forecast listings per city for the coming weeks."""
    prepare(spark)
    return trend_forecast(weekly_volume(passing_rows(tables.snapshots(spark, root))), weeks_ahead)
