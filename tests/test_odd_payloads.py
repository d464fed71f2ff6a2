"""Made-up payloads with one oddity each: every one is either read or quarantined."""

from datetime import datetime

import pytest

from gridlens.operators.forests import fit_forests, predict_forests
from gridlens.sources import payloads as PL
from gridlens.streaming import refresh

GOOD = '{"series": [[3600000, 1.5], [7200000, null]]}'
GENERATION = (
    "<Doc><TimeSeries><a><b><psrType>B16</psrType></b></a><Period><timeInterval><start>2025-01-01T00:00Z</start></timeInterval>"
    "<Point><position>1</position><quantity>5</quantity></Point></Period></TimeSeries></Doc>"
)


@pytest.fixture
def landed(spark):
    def make(*payloads: tuple[str, str]):
        rows = [(i, f, "TR", 1, 1, datetime(2025, 1, 1), datetime(2025, 1, 1), p) for i, (f, p) in enumerate(payloads)]
        return spark.createDataFrame(
            rows,
            "payload_id bigint, feed string, zone string, node_id bigint, batch_id bigint, landed_at timestamp, "
            "covers_from timestamp, payload string",
        )

    return make


def test_pairs_are_read_or_quarantined(landed):
    odd = [GOOD, GOOD + " stray", "", "  ", '{"series": [[3600000, 1', '{"series": [[3600000, "2.5"], [7200000, "x"]]}', GOOD + "," + GOOD]
    payloads = landed(*[("price_pairs", p) for p in odd])
    assert {r["payload_id"] for r in PL.malformed_payloads(payloads).collect()} == {1, 2, 3, 4, 6}
    assert {(r["payload_id"], r["value"]) for r in PL.pair_points(payloads).collect()} == {(0, 1.5), (0, None), (5, 2.5), (5, None)}


def test_a_missing_weather_array_costs_only_its_column(landed):
    payloads = landed(("weather_hourly", '{"hourly": {"time": ["2025-01-01T00:00"], "temperature_2m": [3.5]}}'))
    row = PL.ingest_weather_arrays(payloads).first()
    assert (row["temperature_2m"], row["cloudcover"]) == (3.5, None)


def test_production_type_at_any_depth(landed):
    payloads = landed(("generation_xml", GENERATION), ("generation_xml", GENERATION[:-9]), ("generation_xml", ""))
    assert [tuple(r)[2:3] for r in PL.ingest_generation_documents(payloads).collect()] == [("B16",)]
    assert {r["payload_id"] for r in PL.malformed_payloads(payloads).collect()} == {1, 2}


def test_stream_goes_on_after_a_landing_without_prices(spark, landed, tmp_path):
    source, work = str(tmp_path / "landing"), str(tmp_path / "work")
    landed(("price_pairs", '{"series": []}')).write.parquet(source)
    refresh.run_price_history_stream(spark, source, work)
    landed(("price_pairs", GOOD)).write.mode("append").parquet(source)
    refresh.run_price_history_stream(spark, source, work)
    assert spark.read.parquet(f"{work}/history").count() == 1


def test_forests_do_not_depend_on_the_layout_of_their_rows(spark):
    rows = spark.range(300).selectExpr("id % 2 as node_id", "cast(id % 17 as double) as x", "cast(id % 17 + id % 5 as double) as label")
    found = []
    for parts in (1, 7):
        models = fit_forests(rows.repartition(parts), ["x"], trees=5, depth=4)
        found.append(sorted((r["node_id"], r["x"], r["predicted"]) for r in predict_forests(models, rows, ["x"]).collect()))
    assert found[0] == found[1]
    assert predict_forests(models.limit(0), rows, ["x"]).count() == 0
