"""The market studies on a few made-up prices, with results worked out by hand."""

from datetime import date, datetime, timedelta

import pytest

from gridlens.plans import studies

DAY = datetime(2025, 3, 1)
SCHEMA = (
    "node_id bigint, zone string, timestamp_utc timestamp, price double, currency string, unit string, "
    "resolution string, batch_id bigint, landed_at timestamp"
)


@pytest.fixture
def landed(spark, tmp_path):
    def write(prices: dict[int, float | None], readings=()):
        rows = [(1, "FR", DAY + timedelta(hours=h), p, "EUR", "MWH", "PT60M", 1, DAY) for h, p in prices.items()]
        spark.createDataFrame(rows * 2, SCHEMA).write.parquet(str(tmp_path / "dayahead_prices.parquet"))
        schema = "node_id bigint, timestamp_utc timestamp, psr_type string, quantity_mw double"
        spark.createDataFrame(list(readings), schema).write.parquet(str(tmp_path / "generation_readings.parquet"))
        return str(tmp_path)

    return write


def hour(h: int) -> datetime:
    return DAY + timedelta(hours=h)


def test_streaks_end_at_gaps_and_at_zero(spark, landed):
    base = landed({0: -1.0, 1: -3.0, 2: 0.0, 3: -2.0, 5: -4.0, 6: None, 7: 9.0})
    rows = sorted(tuple(r) for r in studies.negative_price_streaks(spark, base).collect())
    assert rows == [(1, hour(0), hour(1), 2, -3.0, -2.0), (1, hour(3), hour(3), 1, -2.0, -2.0), (1, hour(5), hour(5), 1, -4.0, -4.0)]


def test_gaps_lie_between_covered_times(spark, landed):
    rows = studies.price_gaps(spark, landed({0: 1.0, 1: None, 2: None, 3: 1.0, 4: 1.0, 6: 2.0, 7: None})).collect()
    assert sorted(tuple(r)[1:] for r in rows) == [(hour(1), hour(3), 120.0), (hour(5), hour(6), 60.0)]


def test_storage_buys_before_it_sells(spark, landed):
    base = landed({1: 50.0, 2: 10.0, 3: 30.0, 11: 5.0, 17: 20.0, 24: 9.0, 25: 9.5})
    rows = {r["date"]: tuple(r)[2:] for r in studies.storage_cycle_value(spark, base).collect()}
    assert rows == {date(2025, 3, 1): (2, 3, 19.0, 14.0), date(2025, 3, 2): (None, None, 0.0, None)}


def test_lags_follow_the_clock(spark, landed):
    rows = {r["timestamp_h"]: r for r in studies.clock_time_price_features(spark, landed({0: 1.0, 23: 3.0, 24: 5.0, 49: 7.0})).collect()}
    assert (rows[hour(24)]["lag_24"], rows[hour(24)]["price_ma24h"], rows[hour(24)]["price_ma7d"]) == (1.0, 4.0, 3.0)
    assert (rows[hour(49)]["lag_24"], rows[hour(49)]["price_std24h"]) == (None, None)


def test_capture_price_and_renewable_share(spark, landed):
    made = [(1, hour(0), "B16", 10.0), (1, hour(1), "B16", 30.0), (1, hour(1), "B04", 10.0), (1, hour(5), "B16", 99.0)]
    base = landed({0: 20.0, 1: 40.0, 2: 60.0}, made)
    solar = studies.source_capture_prices(spark, base).where("energy_mwh = 40").first()
    assert tuple(solar)[4:] == (1400.0, 35.0, 40.0, 87.5)
    assert tuple(studies.daily_renewable_share(spark, base).first()) == (1, date(2025, 3, 1), 40.0, 87.5)


def test_studies_of_stored_tables(spark, sf001):
    risk = studies.zone_spread_var(spark, sf001).collect()
    assert len(risk) == 8 and len({r["n_hours"] for r in risk}) == 1 and all(r["cvar_95"] <= r["var_95"] for r in risk)
    drivers = studies.bid_driver_correlation(spark, sf001).collect()
    assert {r["driver"] for r in drivers} == set(studies.BID_DRIVERS) and all(abs(r["corr"]) <= 1.0001 for r in drivers)
    hours = studies.lowest_price_hours_supply(spark, sf001).collect()
    assert {r["rank"] for r in hours} == set(range(1, 11))
