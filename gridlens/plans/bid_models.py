"""Bid models over time: a back-test that never looks ahead, and reports from models trained once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.operators import bidding as B
from gridlens.operators.forecast import BID_FEATURES
from gridlens.operators.forests import predict_forests
from gridlens.plans.forecast import bid_features, estimated_inputs, train_bid_forests
from gridlens.plans.prices import tr_local_prices
from gridlens.session import work_folder
from gridlens.sources import payloads as PL
from gridlens.sources import tables
from gridlens.sources.sinks import cut_lineage, write_partitioned, write_table

#: Weather values that a report needs for each hour.
WEATHER = ["temperature_2m", "cloudcover", "windspeed_10m", "shortwave_radiation"]


def expanding_windows(rows: DataFrame, period: str = "quarter") -> DataFrame:
    """Each row once for every later ``period`` of its node: the rows that a model of that period may see."""
    later = rows.groupBy("node_id").agg(F.collect_set(period).alias("_periods"))
    seen_by = F.explode(F.filter("_periods", lambda p: p > F.col(period)))
    return rows.join(later, "node_id").withColumn(period, seen_by).drop("_periods")


def backtest_bids(features: DataFrame, factor: float = 0.85, q: float = 0.25) -> DataFrame:
    """Retrain each node's bid forest for every quarter on the rows before it, and bid for the quarter's hours.

    ``features`` has the columns of :func:`~gridlens.plans.forecast.bid_features`.  The safe bid of an hour is
    the ``q`` quantile of earlier prices at the same hour of day; hours without any are left out.  The bid is
    the lower of it and ``factor`` times the forecast.  One row per node and quarter with earlier rows.
    """
    rows = cut_lineage(features.withColumn("quarter", F.trunc("datetime", "quarter")))
    keys = ["node_id", "quarter"]
    seen = expanding_windows(rows)
    forecasts = predict_forests(train_bid_forests(seen, keys), rows, BID_FEATURES, keys)
    hours = seen.groupBy(*keys, "hour").agg(F.percentile("label", q).alias("safe"), F.count("*").alias("n"))
    safe = hours.withColumn("train_rows", F.sum("n").over(Window.partitionBy(*keys)))
    price, safe_bid = F.col("label"), F.col("safe")
    bid = F.least(F.col("predicted") * factor, safe_bid)
    return forecasts.join(safe, [*keys, "hour"]).groupBy(*keys).agg(
        F.max("train_rows").alias("train_rows"),
        F.count("*").alias("hours"),
        F.avg(F.abs(price - F.col("predicted"))).alias("forecast_mae"),
        F.avg(F.abs(price - F.col("lag_24"))).alias("naive_mae"),
        (F.avg((price >= bid).cast("double")) * 100).alias("accepted_pct"),
        (F.avg((price >= safe_bid).cast("double")) * 100).alias("safe_accepted_pct"),
    )


def walk_forward_bids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecast error and accepted bids of each Turkish node and quarter, with models that saw earlier rows only."""
    return backtest_bids(bid_features(spark, base_dir))


def stored_model_bids(spark: SparkSession, base_dir: str, first_day: str = "2025-12-01", store: str | None = None) -> DataFrame:
    """Bid reports of every delivery day from ``first_day`` on, all from models trained once on the rows before it.

    The forests are stored at ``store/models`` and the reports at ``store/reports``, partitioned by delivery
    day.  A day's report depends on its weather and on prices of earlier days.  Hours that lack a weather
    value or earlier prices at the same hour are left out.
    """
    store = work_folder(spark, "bids", store)
    start = F.to_timestamp_ntz(F.lit(f"{first_day} 00:00:00"))
    forests = train_bid_forests(bid_features(spark, base_dir).where(F.col("datetime") < start))
    write_table(forests, f"{store}/models")
    weather = PL.ingest_weather_arrays(tables.landed_payloads(spark, base_dir))
    hours = estimated_inputs(weather.where(F.col("datetime") >= start).dropna(subset=WEATHER))
    known = B.prices_before(hours.withColumn("date", F.to_date("datetime")), tr_local_prices(spark, base_dir))
    latest = F.get("past", F.lit(0))
    inputs = known.withColumn("lag_24", latest).withColumn("lag_168", F.coalesce(F.get("past", F.lit(6)), latest))
    scored = predict_forests(spark.read.schema(forests.schema).parquet(f"{store}/models"), inputs, BID_FEATURES)
    report = B.recommend_from_past(scored.withColumnRenamed("predicted", "f"))
    write_partitioned(report, f"{store}/reports", ["date"])
    return spark.read.schema(report.schema).parquet(f"{store}/reports").select(report.columns)
