"""Stored tables that take in new rows: what they rewrite, and that they equal tables built at once."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from gridlens.operators.timeseries import reachable_days
from gridlens.plans import generation, history, updates
from gridlens.sources.chunks import read_chunks
from gridlens.testing import compare_frames

DAY = dt.datetime(2025, 3, 1)


def hour(h: int) -> dt.datetime:
    return DAY + dt.timedelta(hours=h)


def written(folder: str) -> dict[str, float]:
    """When each partition's files were written."""
    return {d: max(os.stat(os.path.join(folder, d, f)).st_mtime_ns for f in os.listdir(os.path.join(folder, d)))
            for d in os.listdir(folder) if d.startswith("date=")}


def rewritten(before: dict[str, float], after: dict[str, float]) -> set[str]:
    return {d[5:] for d in after if after[d] != before.get(d)}


def points(spark, rows):
    """Points (node, hour, price) of one landing."""
    made = [(node, hour(h), float(price), DAY, 1, 1) for node, h, price in rows]
    return spark.createDataFrame(made, "node_id bigint, timestamp timestamp, price_eur_mwh double, landed_at timestamp, batch_id bigint, payload_id bigint")


def test_reach_follows_each_nodes_own_rows(spark):
    days = [(1, DAY.date() + dt.timedelta(days=d), 24, d == 3) for d in range(12)]
    days += [(2, DAY.date() + dt.timedelta(days=d), 1, d == 3) for d in range(12)]
    found = reachable_days(spark.createDataFrame(days, "node_id bigint, date date, n bigint, changed boolean"), 48).collect()
    affected = {n: [r["date"].day - 1 for r in sorted(found) if r["node_id"] == n and r["affected"]] for n in (1, 2)}
    assert affected == {1: [3, 4, 5], 2: list(range(3, 12))}
    assert sorted(r["date"].day - 1 for r in found if r["node_id"] == 1) == [1, 2, 3, 4, 5]


def test_history_merge_rewrites_only_what_a_change_reaches(spark, tmp_path):
    store = str(tmp_path / "history")
    dense = [(1, h, h % 7) for h in range(24 * 30)]
    sparse = [(2, 24 * d, d) for d in range(30)]
    history.merge_history(spark, points(spark, dense + sparse), store)
    before = written(f"{store}/history")
    late = points(spark, [(1, 24 * 4 + 0.5, 99.0)])
    history.merge_history(spark, late, store)
    days = rewritten(before, written(f"{store}/history"))
    assert days == {f"2025-03-{d:02}" for d in range(5, 13)}
    everything = points(spark, dense + sparse + [(1, 24 * 4 + 0.5, 99.0)])
    got = spark.read.parquet(f"{store}/history").drop("date").toPandas()
    assert compare_frames(got, history.history_features(everything).drop("date").toPandas()) == []

    before = written(f"{store}/history"), written(f"{store}/points")
    history.merge_history(spark, late, store)
    assert (written(f"{store}/history"), written(f"{store}/points")) == before


@pytest.mark.parametrize("prefer,price", [("landed", 1.0), ("stored", 1.0), ("incoming", 5.0)])
def test_precedence_of_two_histories(spark, tmp_path, prefer, price):
    store = str(tmp_path / "history")
    history.merge_history(spark, points(spark, [(1, 0, 1.0)]), store)
    later = points(spark, [(1, 0, 5.0), (1, 1, 7.0)]).withColumn("landed_at", F.lit(hour(1)))
    rows = history.merge_history(spark, later, store, prefer).orderBy("timestamp").collect()
    assert [r["price_eur_mwh"] for r in rows] == [price, 7.0] and rows[1]["price_ma24h"] == (price + 7) / 2


def test_imported_history_wins_and_repeats_change_nothing(spark, tmp_path):
    store, csv = str(tmp_path / "history"), str(tmp_path / "old.csv")
    # Made-up export for the test, with a column to ignore, a repeated row and one that can't be read.
    with open(csv, "w") as file:
        file.write("timestamp,weekday,price_eur_mwh,node_id\n2025-03-01T00:00:00Z,x,3.5,1\n2025-03-01T00:00:00Z,x,3.5,1\nsoon,x,9,1\n")
    history.merge_history(spark, points(spark, [(1, 0, 1.0), (1, 1, 2.0)]), store)
    for _ in range(2):
        history.import_price_history(spark, csv, store)
        before = written(f"{store}/history")
        rows = history.merge_history(spark, points(spark, [(1, 0, 8.0), (1, 1, 2.0)]), store).orderBy("timestamp").collect()
        assert [r["price_eur_mwh"] for r in rows] == [3.5, 2.0]
        assert written(f"{store}/history") == before


def landed(spark, rows):
    made = [(1, "FR", hour(h), p, "EUR", 1, hour(at)) for h, p, at in rows]
    return spark.createDataFrame(made, "node_id bigint, zone string, timestamp_utc timestamp, price double, currency string, batch_id bigint, landed_at timestamp")


def test_derived_tables_change_where_prices_arrive(spark, tmp_path):
    first, second = [(0, 10.0, 0), (2, 20.0, 0), (24, 40.0, 0), (50, 5.0, 0)], [(1, 5.0, 60), (2.5, 40.0, 60), (24, 1.0, 60), (0, None, 60)]
    store, at_once = str(tmp_path / "store"), str(tmp_path / "at-once")
    updates.update_derived_tables(spark, landed(spark, first), store)
    before = written(f"{store}/hourly")
    found = updates.update_derived_tables(spark, landed(spark, second), store).orderBy("timestamp_h").collect()
    assert [tuple(r)[1:] for r in found] == [
        (hour(1), None, 5.0, None, -50.0), (hour(2), 20.0, 30.0, 100.0, 500.0), (hour(24), 40.0, 40.0, 100.0, 33.33)
    ]
    assert rewritten(before, written(f"{store}/hourly")) == {"2025-03-01", "2025-03-02"}
    assert updates.update_derived_tables(spark, landed(spark, second), store).count() == 0
    updates.update_derived_tables(spark, landed(spark, first + second), at_once)
    for table in ("prices", "hourly", "daily_summary"):
        one, other = (spark.read.parquet(f"{s}/{table}").withColumn("date", F.col("date").cast("string")).toPandas() for s in (store, at_once))
        assert compare_frames(one, other) == []


def test_series_refresh_parses_only_the_newest_blocks(spark, tmp_path):
    def block(i, start, value, at=0, text=None):
        pair = int(start.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
        return (i, "wind_pairs", "FR", 1, i, hour(at), start, text or f'{{"series": [[{pair}, {value}], [{pair + 3600000}, null]]}}')

    schema = "payload_id bigint, feed string, zone string, node_id bigint, batch_id bigint, landed_at timestamp, covers_from timestamp, payload string"
    # Made-up payloads for the test; the fourth is cut off on purpose.
    rows = [block(1, hour(0), 1), block(2, hour(24), 2, 9), block(3, hour(48), 3, 9), block(4, hour(72), 4, 9, '{"series": [[1'), block(5, hour(48), 8, 10)]
    payloads, store = spark.createDataFrame(rows, schema), str(tmp_path / "series")
    updates.refresh_series(spark, payloads.where("payload_id = 1"), store)
    log = updates.refresh_series(spark, payloads, store, since=str(hour(5)), newest=2).collect()
    assert [tuple(r) for r in log] == [("wind_pairs", 1, 3, 1, 1, 1, hour(48), hour(48), 2)]
    assert sorted(r["value"] for r in spark.read.parquet(store).collect()) == [1.0, 3.0]
    assert updates.refresh_series(spark, payloads, store, since=str(hour(5)), newest=2).first()["rows_added"] == 0


def test_broken_chunk_costs_itself_alone(spark, tmp_path):
    for name, rows in (("a", [(1, 2.0)]), ("b", [(2, 3.0)]), ("empty", [])):
        spark.createDataFrame(rows, "x bigint, y double").coalesce(1).write.parquet(str(tmp_path / "in" / name))
    spark.createDataFrame([(5,)], "x bigint").coalesce(1).write.parquet(str(tmp_path / "in" / "narrow"))
    # A deliberately cut-off file.
    broken = next((tmp_path / "in" / "b").glob("*.parquet"))
    (tmp_path / "in" / "b" / "cut.parquet").write_bytes(broken.read_bytes()[:-20])
    table, files = read_chunks(spark, str(tmp_path / "in"), "x bigint, y double")
    assert sorted(tuple(r) for r in table.collect()) == [(1, 2.0), (2, 3.0), (5, None)]
    report = {r["path"].split("/in/")[1].split("/")[0] + str("cut." in r["path"]): r for r in files.collect()}
    assert report["bTrue"]["error"] and report["bTrue"]["rows"] == 0
    assert [report[k]["rows"] for k in ("aFalse", "bFalse", "narrowFalse", "emptyFalse")] == [1, 1, 1, 0]
    assert all(r["error"] is None for k, r in report.items() if k != "bTrue")


def test_wide_mix_takes_in_new_sources(spark, tmp_path):
    def readings(at, *rows):
        return spark.createDataFrame([(1, hour(at), code, mw) for code, mw in rows], "node_id bigint, timestamp_utc timestamp, psr_type string, quantity_mw double")

    path = str(tmp_path / "mix")
    generation.store_wide_mix(readings(0, ("B16", 60.0), ("B04", 40.0)), path)
    rows = generation.store_wide_mix(readings(24, ("B16", 10.0), ("B14", 30.0)), path).orderBy("timestamp_utc").collect()
    assert [(r["Solar"], r["Fossil Gas"], r["Nuclear"], r["renewable_share_pct"]) for r in rows] == [
        (60.0, 40.0, None, 60.0), (10.0, None, 30.0, 25.0)
    ]
