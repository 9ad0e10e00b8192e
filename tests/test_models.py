"""The withdrawal model's held-out accuracy, and the trend forecast."""

import datetime as dt

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from snapmart.operators.snapshots import passing_rows
from snapmart.plans import models
from snapmart.session import work_root
from snapmart.sources import tables


def test_withdrawal_model_beats_chance_on_later_snapshots(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    examples = models.listing_examples(passing_rows(tables.snapshots(spark, root)), tables.history(spark, root))
    known = examples.where(F.col("label").isNotNull())
    names = sorted(r[0] for r in known.select("snapshot").distinct().collect())
    cut = names[len(names) * 3 // 5]
    # What was known at the cut: outcomes of events that had left the feed by then.
    train, test = known.where(F.col("_last") < cut), known.where(F.col("snapshot") >= cut)
    model = models.fit_withdrawal(train, work_root(spark, "test-model") + "/model")
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(test))
    assert auc > 0.6


def test_withdrawal_scores_are_probabilities_for_current_listings(spark, sf001):
    _, scored = models.withdrawal_model(passing_rows(tables.snapshots(spark, sf001)), tables.history(spark, sf001))
    rows = scored.collect()
    assert rows and all(0.0 <= r["p_withdraw"] <= 1.0 for r in rows)
    assert len({r["listed_in"] for r in rows}) == 1


def test_fitting_and_scoring_read_examples_that_were_written_once(spark, sf0001):
    _, scored = models.withdrawal_model(passing_rows(tables.snapshots(spark, sf0001)), tables.history(spark, sf0001))
    assert "Exchange" not in scored._jdf.queryExecution().executedPlan().toString()


def test_examples_count_versions_from_before_the_first_snapshot(spark, sf0001):
    passing, none = passing_rows(tables.snapshots(spark, sf0001)), tables.history(spark, sf0001).limit(0)
    plain = {(r["id"], r["snapshot"]): r for r in models.listing_examples(passing, none).collect()}
    chosen = min(plain)[0]
    # Made-up versions: two from long before the snapshots, one from long after.
    starts = [dt.datetime(2001, 1, 1), dt.datetime(2001, 2, 1), dt.datetime(2101, 1, 1)]
    known = spark.createDataFrame([(chosen, t) for t in starts], "id string, effective_start_date timestamp")
    found = {(r["id"], r["snapshot"]): r for r in models.listing_examples(passing, known).collect()}
    assert found.keys() == plain.keys()
    for key, row in found.items():
        assert row["n_versions"] == plain[key]["n_versions"] + (2 if key[0] == chosen else 0)
        assert (row["first_lead"] > plain[key]["first_lead"] + 3650) == (key[0] == chosen)


def test_trend_forecast_extends_a_straight_line(spark):
    # a made-up weekly series: 100 listings growing by 5 a week
    start = dt.date(2025, 3, 2)
    weekly = spark.createDataFrame(
        [("Utrecht", start + dt.timedelta(weeks=i), 100.0 + 5 * i) for i in range(6)],
        "city string, week_start date, listings double")
    got = sorted((r["week_start"], round(r["forecast_listings"], 6))
                 for r in models.trend_forecast(weekly, 2).collect())
    assert got == [(start + dt.timedelta(weeks=6), 130.0), (start + dt.timedelta(weeks=7), 135.0)]


def test_forecast_starts_after_the_latest_week_and_counts_empty_weeks(spark):
    # made-up series: one city leaves the feed after two weeks
    start = dt.date(2025, 3, 2)
    rows = [("Utrecht", start + dt.timedelta(weeks=i), 10.0) for i in range(4)]
    rows += [("Delft", start + dt.timedelta(weeks=i), 6.0) for i in range(2)]
    weekly = spark.createDataFrame(rows, "city string, week_start date, listings double")
    got = {r["city"]: (r["week_start"], r["n_weeks"], round(r["forecast_listings"], 6))
           for r in models.trend_forecast(weekly, 1).collect()}
    after = start + dt.timedelta(weeks=4)
    assert got == {"Utrecht": (after, 4, 10.0), "Delft": (after, 4, 0.0)}


def test_forecast_of_held_back_weeks_beats_the_mean_of_all_cities(spark, data_dir):
    weekly = models.weekly_volume(passing_rows(tables.snapshots(spark, f"{data_dir}/sf0.1"))).collect()
    weeks = sorted({r["week_start"] for r in weekly})
    past = [r for r in weekly if r["week_start"] < weeks[-2]]
    mean = sum(r["listings"] for r in past) / len(past)
    forecast = {(r["city"], r["week_start"]): r["forecast_listings"] for r in models.trend_forecast(
        spark.createDataFrame(past, "city string, week_start date, listings double"), 2).collect()}
    held = [(r["listings"], forecast[r["city"], r["week_start"]]) for r in weekly
            if (r["city"], r["week_start"]) in forecast]
    assert held
    assert sum(abs(y - f) for y, f in held) < sum(abs(y - mean) for y, _ in held)
