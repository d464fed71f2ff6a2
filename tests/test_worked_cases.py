"""Hand-worked cases of the operators on small rows built here, including odd rows."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from gridlens.functions.rounding import rnd
from gridlens.operators import bidding as B
from gridlens.operators import forecast as FC
from gridlens.operators import generation as G
from gridlens.operators import markets as M
from gridlens.operators import prices as P
from gridlens.operators import risk as R
from gridlens.operators import timeseries as TS
from gridlens.plans.forecast import delivery_day_inputs

UTC = dt.timezone.utc


def ts(s):
    return dt.datetime.fromisoformat(s).replace(tzinfo=UTC)


def test_half_even_rounding(spark):
    df = spark.createDataFrame([(1.015,), (1.025,), (113.51499999999999,), (-2.5,), (None,)], "x double")
    got = [r[0] for r in df.select(rnd("x", 2)).collect()[:3]] + [r[0] for r in df.select(rnd("x", 0)).collect()[3:]]
    assert got == [1.02, 1.02, 113.52, -2.0, None]


def test_settle_first_landed_and_latest(spark):
    schema = "node_id bigint, zone string, timestamp_utc timestamp, price double, currency string, unit string, resolution string, batch_id bigint, landed_at timestamp"
    t0 = ts("2025-01-01T00:00:00")
    rows = [
        (1, "DE_LU", t0, 10.0, "EUR", "MWH", "PT60M", 1, ts("2025-01-01T01:00:00")),
        (1, "DE_LU", t0, 10.0, "EUR", "MWH", "PT60M", 1, ts("2025-01-01T01:00:00")),  # exact repeat
        (1, "DE_LU", t0, 11.0, "EUR", "MWH", "PT60M", 2, ts("2025-01-02T01:00:00")),  # later revision
        (1, "DE_LU", t0, None, "EUR", "MWH", "PT60M", 3, ts("2025-01-03T01:00:00")),  # null never wins
        (2, "DE_LU", t0, None, "EUR", "MWH", "PT60M", 1, ts("2025-01-01T01:00:00")),  # only null: no row
    ]
    raw = spark.createDataFrame(rows, schema)
    first = P.settle_first_landed(raw).collect()
    assert [(r.node_id, r.price, r.batch_id) for r in first] == [(1, 10.0, 1)]
    latest = P.settle_latest(raw).collect()
    assert [(r.node_id, r.price, r.batch_id) for r in latest] == [(1, 11.0, 2)]


def test_quarter_hour_resample_and_negative_hours(spark):
    schema = "node_id bigint, zone string, timestamp_utc timestamp, price double, currency string, batch_id bigint, landed_at timestamp"
    land = ts("2026-02-28T12:00:00")
    rows = [(1, "DE_LU", ts("2026-03-01T23:00:00"), 10.0, "EUR", 1, land),
            (1, "DE_LU", ts("2026-03-01T23:15:00"), -1.5, "EUR", 1, land),
            (1, "DE_LU", ts("2026-03-01T23:45:00"), 250.0, "EUR", 1, land)]
    h = P.hourly_prices(spark.createDataFrame(rows, schema)).collect()
    assert len(h) == 1 and h[0].intervals == 3 and round(h[0].price, 2) == 86.17


def test_peak_flag(spark):
    from gridlens.functions.calendar import is_peak, weekday_monday0

    stamps = [ts("2025-03-03T07:00:00"), ts("2025-03-03T08:00:00"), ts("2025-03-03T20:00:00"),
              ts("2025-03-03T21:00:00"), ts("2025-03-08T12:00:00")]
    df = spark.createDataFrame([(s,) for s in stamps], "t timestamp")
    got = [r[0] for r in df.select(is_peak(F.hour("t"), weekday_monday0("t") >= 5)).collect()]
    assert got == [False, True, True, False, False]


def test_autumn_clock_change_hours_stay_apart(spark):
    schema = "node_id bigint, zone string, timestamp_utc timestamp, price double, currency string, batch_id bigint, landed_at timestamp"
    land = ts("2025-10-25T12:00:00")
    rows = [(1, "DE_LU", ts("2025-10-26T00:30:00"), 1.0, "EUR", 1, land), (1, "DE_LU", ts("2025-10-26T01:30:00"), 2.0, "EUR", 1, land)]
    assert P.hourly_prices(spark.createDataFrame(rows, schema)).count() == 2


def test_rolling_and_returns(spark):
    rows = [(1, ts("2025-01-01T00:00:00"), 10.0), (1, ts("2025-01-01T01:00:00"), 20.0), (1, ts("2025-01-01T02:00:00"), 60.0)]
    df = spark.createDataFrame(rows, "node_id bigint, timestamp timestamp, price_eur_mwh double")
    out = TS.rolling_features(df).orderBy("timestamp").collect()
    assert [r.price_ma24h for r in out] == [10.0, 15.0, 30.0]
    assert [r.price_std24h for r in out] == [None, 7.07, 26.46]
    rows = [(1, ts(f"2025-01-01T0{i}:00:00"), v) for i, v in enumerate([10.0, 0.0, 5.0, -10.0, -5.0])]
    r = TS.returns_pct(spark.createDataFrame(rows, "node_id bigint, timestamp_h timestamp, price double"))
    got = [x.price_return_pct for x in r.orderBy("timestamp_h").collect()]
    assert got[0] is None and got[1] == -100.0 and got[2] is None
    assert math.isclose(got[3], -300.0) and math.isclose(got[4], -50.0)


def test_zone_matrix_extremes_and_ties(spark):
    t = ts("2025-05-01T10:00:00")
    rows = [("DE_LU", t, 50.0), ("FR", t, 50.0), ("NL", t, 80.0), ("TR", t, 10.0)]
    out = M.zone_price_matrix(spark.createDataFrame(rows, "zone string, timestamp_h timestamp, price double")).collect()[0]
    assert (out.price_spread, out.cheapest, out.most_expensive) == (30.0, "DE_LU", "NL")


def test_var_cvar(spark):
    rows = [(1, float(v)) for v in range(-20, 20)]
    out = R.var_cvar(spark.createDataFrame(rows, "node_id bigint, ret double")).collect()[0]
    assert (out.var_95, out.cvar_95) == (-18.0, -19.5)
    rows = [(1, float(v)) for v in range(1, 20)]
    out = R.var_cvar(spark.createDataFrame(rows, "node_id bigint, ret double")).collect()[0]
    assert (out.var_95, out.cvar_95) == (1.0, None)


def test_arbitrage_gross_and_net(spark):
    t = [ts(f"2025-03-01T0{i}:00:00") for i in range(4)]
    spreads = spark.createDataFrame([(t[0], "FR", -40.0), (t[1], "FR", -30.0), (t[2], "FR", -5.0), (t[3], "FR", 10.0)],
                                    "timestamp_h timestamp, zone string, spread double")
    s = M.arbitrage_summary(M.arbitrage_pnl(spreads)).collect()[0]
    assert (s.theoretical_total, s.theoretical_trades, s.realistic_trades) == (7000.0, 2, 1)
    assert math.isclose(s.realistic_total, 1200.0) and round(s.reduction_pct, 1) == 82.9
    n = M.arbitrage_summary(M.arbitrage_pnl(spreads, net=True)).collect()[0]
    assert math.isclose(n.theoretical_total, 6000.0) and math.isclose(n.realistic_total, 300.0)


def test_hour_pair_backtest(spark):
    rows = []
    for day, (buy, sell) in enumerate([(10.0, 50.0), (40.0, 45.0), (60.0, 30.0)], start=1):
        rows += [(1, ts(f"2025-01-0{day}T11:00:00"), buy), (1, ts(f"2025-01-0{day}T17:00:00"), sell)]
    rows.append((1, ts("2025-01-04T11:00:00"), 5.0))  # day without a sell leg
    trades = R.hour_pair_backtest(spark.createDataFrame(rows, "node_id bigint, timestamp_h timestamp, price double"))
    got = trades.orderBy("date").collect()
    assert [r.daily_pnl for r in got] == [40.0, 5.0, -30.0] and got[-1].cum_pnl == 15.0
    s = R.backtest_summary(trades).collect()[0]
    assert (s.win_rate_pct, s.flagged_trades, s.flagged_net_pnl) == (66.7, 2, 8.0)


def test_generation_mix_double_count(spark):
    t = ts("2025-01-01T00:00:00")
    rows = [(1, t, "B16", 60.0, "out"), (1, t, "B04", 40.0, "out"), (1, t, None, None, "out")]
    df = spark.createDataFrame(rows, "node_id bigint, timestamp_utc timestamp, psr_type string, quantity_mw double, flow_direction string")
    a = G.generation_mix(df).collect()[0]
    assert (a.total_generation_mw, a.renewable_share_pct) == (100.0, 60.0)
    b = G.generation_mix(df, double_count=True).collect()[0]
    assert (b.total_generation_mw, b.renewable_share_pct) == (160.0, 37.5)


def test_chronological_split_counts(spark):
    rows = [(1, ts(f"2025-01-01T{i:02d}:00:00")) for i in range(11)]
    out = FC.chronological_split(spark.createDataFrame(rows, "node_id bigint, timestamp timestamp"), "timestamp")
    assert out.where("split = 'test'").count() == 3 and out.where("split = 'train'").count() == 8


def test_delivery_day_estimates(spark):
    weather = spark.createDataFrame(
        [(7, dt.datetime(2025, 12, 31, 12), 20.0, 10.0, 3.0, 400.0),
         (7, dt.datetime(2025, 12, 31, 13), None, 10.0, 3.0, None)],  # missing weather propagates
        "node_id bigint, datetime timestamp_ntz, temperature_2m double, cloudcover double, windspeed_10m double, shortwave_radiation double",
    )
    history = spark.createDataFrame([(7, dt.datetime(2025, 12, 30, 12), 100.0)], "node_id bigint, datetime timestamp_ntz, price double")
    rows = {r.hour: r for r in delivery_day_inputs(weather, history).collect()}
    r = rows[12]
    assert (r.sun, r.renewable, r.consumption, r.net_surplus, round(r.re_share, 2)) == (20.0, 15200.0, 31000.0, -15800.0, 33.78)
    assert (r.lag_24, r.lag_168) == (100.0, 100.0)
    assert rows[13].consumption is None and rows[13].re_share is None


def test_bid_band_and_risk(spark):
    hist = spark.createDataFrame(
        [(1, dt.datetime(2025, 1, d, 10), p) for d, p in zip(range(1, 5), [1000.0, 2000.0, 3000.0, 4000.0])],
        "node_id bigint, datetime timestamp_ntz, price double",
    )
    f = spark.createDataFrame([(1, 10, 3000.0)], "node_id bigint, hour int, f double")
    r = B.recommend_bids(f, hist).collect()[0]
    assert (r.lower_bound, r.upper_bound, r.recommended_bid, r.acceptance_pct, r.risk) == (2355.0, 3645.0, 1750.0, 75.0, "MED")
    s = B.bid_risk_summary(B.recommend_bids(f, hist)).collect()[0]
    assert (s.low_hours, s.med_hours, s.high_hours, s.low_hour_list) == (0, 1, 0, [])
