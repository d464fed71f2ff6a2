"""Readers, unions, feed normalisation and row-level feature helpers on small built rows."""

import datetime as dt
import os

from pyspark.sql import functions as F

from gridlens.operators import features as FT
from gridlens.operators import generation as G
from gridlens.sources import feeds as FD
from gridlens.sources import tables

UTC = dt.timezone.utc


def test_read_series_csv_parses_offsets_and_tolerates_missing_file(spark, scratch):
    path = os.path.join(scratch, "prices_csv")
    os.makedirs(path, exist_ok=True)
    # Made-up export for the test, with one deliberately unparsable time.
    with open(os.path.join(path, "part.csv"), "w") as fh:
        fh.write("timestamp,price_eur_mwh\n2025-01-01 01:00:00+01:00,10.5\nnot a time,3\n")
    df = tables.read_series_csv(spark, path, "timestamp timestamp, price_eur_mwh double", ["timestamp"])
    rows = df.orderBy("price_eur_mwh").collect()
    assert rows[0].timestamp is None and rows[1].price_eur_mwh == 10.5
    got = spark.createDataFrame([rows[1]]).select(F.date_format("timestamp", "yyyy-MM-dd HH:mm").alias("t")).first().t
    assert got == "2025-01-01 00:00"
    empty = tables.read_series_csv(spark, os.path.join(scratch, "nothing_here"), "timestamp timestamp, price_eur_mwh double")
    assert empty.count() == 0 and empty.columns == ["timestamp", "price_eur_mwh"]


def test_union_feeds_fills_missing_columns(spark):
    a = spark.createDataFrame([(1, 2.0)], "node_id bigint, price double")
    b = spark.createDataFrame([(2, "FR")], "node_id bigint, zone string")
    out = tables.union_feeds(a, b).orderBy("node_id").collect()
    assert [(r.node_id, r.price, r.zone) for r in out] == [(1, 2.0, None), (2, None, "FR")]


def test_normalize_market_feed(spark):
    # Made-up raw rows for the test: a padded number, a dash for a missing value, a bad time.
    raw = spark.createDataFrame(
        [("2025-01-01T03:00:00+03:00", " 12.5 "), ("2025-01-01T04:00:00+03:00", "-"), ("bad", "1")],
        "tarih string, deger string",
    )
    out = FD.normalize_market_feed(raw, {"tarih": "datetime", "deger": "price"}, value_cols=["price"], drop_null=["price"])
    rows = out.collect()
    assert [(r.datetime, r.price) for r in rows] == [(dt.datetime(2025, 1, 1, 3, 0), 12.5)]


def test_price_flags_zero_is_not_negative(spark):
    df = FT.price_flags(spark.createDataFrame([(-0.01,), (0.0,), (200.0,), (200.01,)], "price double"))
    got = [(r.negative_price, r.price_spike) for r in df.collect()]
    assert got == [(True, False), (False, False), (False, False), (False, True)]


def test_spark_spread_with_gas_column_and_run_stamp(spark):
    df = spark.createDataFrame([(100.0, 40.0), (60.0, 35.0)], "price_eur_mwh double, gas double")
    out = FT.stamp_run(FT.spark_spread(df, gas=F.col("gas")), "2026-07-01T06:00:00Z").collect()
    assert [(r.spark_spread_eur_mwh, r.spark_spread_positive) for r in out] == [(20.0, True), (-10.0, False)]
    assert out[0].last_updated == "2026-07-01 08:00"


def test_supply_balance_and_time_slice(spark):
    df = spark.createDataFrame([(10.0, 5.0, 20.0, 0.0), (None, 5.0, 20.0, 30.0)], "wind double, sun double, consumption double, total double")
    out = FT.supply_balance(df, ["wind", "sun"], total="total").collect()
    assert (out[0].renewable, out[0].net_surplus, out[0].re_share) == (15.0, -5.0, None)
    assert out[1].renewable is None and out[1].net_surplus is None
    t = [dt.datetime(2025, 1, 1, h, tzinfo=UTC) for h in range(4)]
    sl = FT.time_slice(spark.createDataFrame([(x,) for x in t], "ts timestamp"), "ts", t[1], t[3])
    assert sl.count() == 2


def test_join_without_resampling_repeats_prices(spark):
    h = dt.datetime(2025, 11, 1, 12, tzinfo=UTC)
    hourly = spark.createDataFrame([(1, h, -5.0)], "node_id bigint, timestamp_h timestamp, price_eur_mwh double")
    mix = spark.createDataFrame(
        [(1, h + dt.timedelta(minutes=15 * q), 100.0 + q, 50.0) for q in range(4)],
        "node_id bigint, timestamp_utc timestamp, total_generation_mw double, total_renewable_mw double",
    )
    once = G.join_price_generation(hourly, mix).collect()
    assert len(once) == 1 and once[0].total_generation_mw == 101.5
    assert G.join_price_generation(hourly, mix, resample=False).where("price_eur_mwh < 0").count() == 4


def test_generation_mix_wide(spark):
    t = dt.datetime(2025, 1, 1, tzinfo=UTC)
    by_source = spark.createDataFrame([(1, t, "Solar", 60.0, True), (1, t, "Fossil Gas", 40.0, False)],
                                      "node_id bigint, timestamp_utc timestamp, source string, mw double, is_renewable boolean")
    row = G.generation_mix_wide(by_source, ["Solar", "Fossil Gas", "Nuclear"]).collect()[0]
    assert (row.Solar, row["Fossil Gas"], row.Nuclear, row.renewable_share_pct) == (60.0, 40.0, None, 60.0)
