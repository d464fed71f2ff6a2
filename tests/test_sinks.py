"""Stored outputs: date-partitioned writes, reruns and the refresh run."""

import os

from gridlens.plans import generation, markets, prices, refresh
from gridlens.testing import compare_frames


def test_first_landed_rerun_gives_same_table(spark, sf001, scratch):
    out = os.path.join(scratch, "settled")
    prices.first_landed_prices(spark, sf001, output=out)
    once = spark.read.parquet(out).toPandas()
    prices.first_landed_prices(spark, sf001, output=out)
    twice = spark.read.parquet(out).toPandas()
    assert len(once) == prices.first_landed_prices(spark, sf001).count()
    assert compare_frames(once, twice) == []


def test_daily_refresh_run_writes_every_step(spark, sf001, scratch):
    out = os.path.join(scratch, "refresh")
    report = {r.step: r.rows for r in refresh.daily_refresh_run(spark, sf001, output_dir=out).collect()}
    steps = ["price_history", "zone_prices", "generation_mix", "merged_dataset", "daily_summary", "return_var_cvar"]
    assert list(report) == steps
    stored = {name: spark.read.parquet(os.path.join(out, name)).toPandas() for name in steps}
    assert {name: len(rows) for name, rows in stored.items()} == report
    again = {r.step: r.rows for r in refresh.daily_refresh_run(spark, sf001, output_dir=out).collect()}
    assert again == report

    merged = stored["merged_dataset"]
    wanted = generation.merged_dataset(spark, sf001).toPandas()
    assert compare_frames(merged[wanted.columns], wanted) == []
    daily = stored["daily_summary"].set_index(["node_id", "date"]).sort_index()
    by_hand = merged.groupby(["node_id", "date"])["price_eur_mwh"].agg(["min", "max", "mean"]).sort_index()
    assert (daily["min_price"] == by_hand["min"]).all() and (daily["max_price"] == by_hand["max"]).all()
    assert ((daily["avg_price"] - by_hand["mean"]).abs() < 0.006).all()
    returns = merged.groupby("node_id")["price_return_pct"].count()
    risk = stored["return_var_cvar"].set_index("node_id")
    assert (risk["n_returns"] == returns[risk.index]).all()


def test_zone_matrix_export_has_header(spark, sf001, scratch):
    out = os.path.join(scratch, "matrix_csv")
    df = markets.zone_price_matrix(spark, sf001, output=out)
    back = spark.read.option("header", "true").csv(out)
    assert back.columns == df.columns and back.count() == df.count()
