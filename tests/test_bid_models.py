"""Bid models over time on made-up features, and the laws of the bid reports on landed tables."""

import datetime as dt
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridlens.operators import bidding
from gridlens.operators.forecast import BID_FEATURES
from gridlens.plans import bid_models, forecast

START = dt.datetime(2025, 1, 1)


@pytest.fixture(scope="module")
def features(spark):
    rng = np.random.default_rng(5)
    rows = []
    for day in range(0, 290):
        for hour in (3, 12):
            values = rng.normal(size=len(BID_FEATURES)).tolist()
            moment = START + dt.timedelta(days=day, hours=hour)
            values[0], values[BID_FEATURES.index("lag_24")] = float(hour), 100.0
            rows.append((1, moment, *values, 100 + 5 * hour + 10 * values[4]))
    names = ", ".join(f"{f} double" for f in BID_FEATURES)
    return spark.createDataFrame(rows, f"node_id bigint, datetime timestamp_ntz, {names}, label double").withColumn("hour", F.col("hour").cast("int"))


def test_later_prices_leave_earlier_quarters_alone(features):
    def report(rows):
        return {r["quarter"].month: r for r in bid_models.backtest_bids(rows).collect()}

    planted = features.withColumn("label", F.when(F.col("datetime") >= dt.datetime(2025, 7, 1), F.col("label") * 9).otherwise(F.col("label")))
    usual, changed = report(features), report(planted)
    assert set(usual) == {4, 7, 10}
    assert usual[4] == changed[4]
    assert usual[7]["train_rows"] == changed[7]["train_rows"] == 2 * 181
    assert changed[7]["forecast_mae"] > 10 * usual[7]["forecast_mae"]
    for row in usual.values():
        assert row["accepted_pct"] >= row["safe_accepted_pct"] and row["forecast_mae"] < row["naive_mae"]


def test_hours_without_earlier_prices_are_left_out(features):
    new_hour = features.where("datetime >= '2025-04-01'").where("hour = 12").withColumn("hour", F.lit(13)).limit(4)
    row = bid_models.backtest_bids(features.where("datetime < '2025-07-01'").unionByName(new_hour)).first()
    assert row["hours"] == 2 * 91


def test_reports_from_stored_models(spark, sf001, tmp_path):
    store = str(tmp_path / "bids")
    rows = bid_models.stored_model_bids(spark, sf001, store=store).toPandas()
    assert len(rows) and not rows.duplicated(["node_id", "date", "hour"]).any()
    assert (rows["recommended_bid"] <= rows["safe_bid"] + 0.5).all()
    assert (rows["lower_bound"] <= rows["ptf_forecast"] + 1).all() and (rows["ptf_forecast"] <= rows["upper_bound"] + 1).all()
    train = forecast.bid_features(spark, sf001).where("datetime < '2025-12-01'").agg(F.min("label"), F.max("label")).first()
    assert rows["ptf_forecast"].between(train[0] - 1, train[1] + 1).all()

    # The delivery-day report scores with the same stored forests.
    report = forecast.bid_report(spark, sf001, models=f"{store}/models").toPandas()
    assert len(report) and (report["lower_bound"] <= report["ptf_forecast"] + 1).all()
    expected = np.select([report["acceptance_pct"] >= 85, report["acceptance_pct"] >= 75], ["LOW", "MED"], "HIGH")
    near_limit = report["acceptance_pct"].isin([85.0, 75.0])
    assert (near_limit | (expected == report["risk"])).all()
    last = rows[rows["date"] == dt.date(2025, 12, 31)].set_index("hour")["ptf_forecast"].sort_index()
    assert (last == report.set_index("hour")["ptf_forecast"].sort_index()[last.index]).all()


def test_report_work_grows_with_the_history(spark):
    # So many prices that comparing each with a freshly computed mean or quantile would take minutes.
    prices = np.round(np.random.default_rng(2).normal(100, 30, size=60_000), 2)
    row = spark.range(1).select(
        F.lit(1).alias("node_id"), F.lit("2025-12-01").cast("date").alias("date"), F.lit(3).alias("hour"), F.lit(90.0).alias("f")
    ).crossJoin(spark.createDataFrame([(prices.tolist(),)], "past array<double>"))
    started = time.monotonic()
    report = bidding.recommend_from_past(row).first()
    assert time.monotonic() - started < 30
    bid = min(90 * 0.85, np.quantile(prices, 0.25))
    assert report["safe_bid"] == pytest.approx(np.quantile(prices, 0.25))
    assert report["upper_bound"] == round(90 + 0.5 * prices.std(ddof=1))
    assert report["acceptance_pct"] == pytest.approx(100 * np.mean(prices >= bid), abs=0.051)


def test_delivery_day_report_reads_its_inputs_once(spark, sf001):
    report = forecast.bid_report(spark, sf001)
    # Training has read the tables; the report itself goes on from what was kept, and from the stored trees.
    files = report.inputFiles()
    assert files and not any("landed_payloads" in f or "dayahead_prices" in f for f in files)
    assert report.count() == 24
