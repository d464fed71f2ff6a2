"""Plan checks: no row-at-a-time Python, no window without a partition key, landed rows
pre-aggregated and shuffled on keys with many values, and approximate quantiles within
their rank bound."""

import re

import numpy as np
import pytest

from gridlens.plans import  generation, prices, risk
from gridlens.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_landed_prices_pre_aggregate_before_shuffling_on_fine_keys(spark, sf001):
    plan = _plan(prices.resample_hourly(spark, sf001))
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    assert len(exchanges) == 2
    # The hour bucket may appear as Spark's own name for the grouping expression.
    assert any("timestamp_utc" in e for e in exchanges)
    assert any("timestamp_h" in e or "_groupingexpression" in e for e in exchanges)
    assert all("node_id" in e for e in exchanges)
    assert "partial_min" in plan and "partial_avg" in plan


def _rank_ok(values, q, got, tol):
    v = np.sort(np.asarray(values))
    n = len(v)
    pos = np.flatnonzero(v == got)
    return len(pos) > 0 and np.min(np.abs(pos - q * n)) <= tol * n + 1


def test_approximate_quantiles_within_rank_bound(spark, sf001):
    clean = prices.clean_prices(spark, sf001).select("zone", "price").toPandas()
    got = prices.approx_zone_quantiles(spark, sf001).toPandas()
    for r in got.itertuples():
        vals = clean[clean.zone == r.zone].price.to_numpy()
        assert r.n == len(vals)
        assert _rank_ok(vals, r.decile / 10, r.value, 0.01)
    for _, g in got.groupby("zone"):
        assert list(g.sort_values("decile").value) == sorted(g.value)


def test_approximate_bid_guide_within_rank_bound(spark, sf001):
    from pyspark.sql import functions as F

    from gridlens.functions.calendar import local_wall_clock

    clean = prices.clean_prices(spark, sf001)
    local = clean.select(
        "zone",
        F.when(F.col("zone") == "TR", F.hour(local_wall_clock("timestamp_utc", 3))).otherwise(F.hour("timestamp_utc")).alias("hour"),
        "price",
    ).toPandas()
    got = prices.approx_hourly_bid_guide(spark, sf001).toPandas()
    for r in got.itertuples():
        vals = local[(local.zone == r.zone) & (local.hour == r.hour)].price.to_numpy()
        assert r.n == len(vals) and abs(r.avg_price - vals.mean()) < 1e-6
        assert _rank_ok(vals, 0.25, r.q25, 0.01) and _rank_ok(vals, 0.75, r.q75, 0.01)


def test_tables_are_read_with_pruned_columns(spark, sf001):
    plan = _plan(prices.hourly_profile(spark, sf001))
    schema = re.search(r"FileScan parquet \[([^\]]*)\]", plan).group(1)
    assert "unit" not in schema and "resolution" not in schema
    assert tables.read_table(spark, sf001, "dayahead_prices", ["node_id"]).columns == ["node_id"]


def test_generation_readings_are_dealt_before_they_are_aggregated(spark, sf001):
    final = _plan(generation.generation_by_source(spark, sf001)).split("== Initial Plan ==")[-1]
    read = final[final.index("Exchange"):]
    assert final.count("Exchange hashpartitioning") == 1 and "Aggregate" not in read
