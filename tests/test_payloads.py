"""Payload ingest against brute-force readers written with the standard library."""

import datetime as dt
import json
import xml.etree.ElementTree as ET

import pandas as pd
import pytest
from gridlens.sources import payloads as PL
from gridlens.sources import tables
from gridlens.testing import compare_frames

RENEWABLE = {"B01", "B09", "B10", "B11", "B12", "B15", "B16", "B18", "B19"}


def _local(tag):
    return tag.rsplit("}", 1)[-1]


def _child(el, name):
    for c in el:
        if _local(c.tag) == name:
            return c
    return None


def _text(el, *path):
    for p in path:
        if el is None:
            return None
        el = _child(el, p)
    return None if el is None else el.text


def _start(text):
    return dt.datetime.strptime(text, "%Y-%m-%dT%H:%MZ").replace(tzinfo=dt.timezone.utc)


def _rows(spark, base, feed):
    return tables.landed_payloads(spark, base).where(f"feed = '{feed}'").select(
        "payload_id", "zone", "node_id", "landed_at", "payload").toPandas()


def _half_even(x, d):
    from decimal import ROUND_HALF_EVEN, Decimal

    return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-9)).quantize(Decimal(1).scaleb(-d), rounding=ROUND_HALF_EVEN))


def brute_price_documents(pdf):
    best = {}
    for r in pdf.itertuples():
        try:
            root = ET.fromstring(r.payload)
        except ET.ParseError:
            continue
        for s in [c for c in root if _local(c.tag) == "TimeSeries"]:
            cur = _text(s, "currency_Unit.name") or "EUR"
            unit = _text(s, "price_Measure_Unit.name") or "MWH"
            for per in [c for c in s if _local(c.tag) == "Period"]:
                start = _text(per, "timeInterval", "start")
                if start is None:
                    continue
                res = _text(per, "resolution")
                step = 60 if res in (None, "PT60M") else 15
                for pt in [c for c in per if _local(c.tag) == "Point"]:
                    amount = _text(pt, "price.amount")
                    if amount is None:
                        continue
                    pos = int(_text(pt, "position") or 1)
                    t = _start(start) + dt.timedelta(minutes=(pos - 1) * step)
                    price = _half_even(float(amount), 2)
                    key = (r.node_id, t)
                    cand = ((r.landed_at, r.payload_id, price), (r.node_id, r.zone, t, price, cur, unit))
                    if key not in best or cand[0] < best[key][0]:
                        best[key] = cand
    cols = ["node_id", "zone", "timestamp_utc", "price_eur_mwh", "currency", "unit"]
    return pd.DataFrame([v[1] for v in best.values()], columns=cols)


def brute_generation_documents(pdf):
    best = {}
    for r in pdf.itertuples():
        try:
            root = ET.fromstring(r.payload)
        except ET.ParseError:
            continue
        for s in [c for c in root if _local(c.tag) == "TimeSeries"]:
            psr = next((e.text for e in s.iter() if _local(e.tag) == "psrType"), None) or "Unknown"
            for per in [c for c in s if _local(c.tag) == "Period"]:
                start = _text(per, "timeInterval", "start")
                if start is None:
                    continue
                step = 60 if _text(per, "resolution") == "PT60M" else 15
                for pt in [c for c in per if _local(c.tag) == "Point"]:
                    q = _text(pt, "quantity")
                    if q is None:
                        continue
                    pos = int(_text(pt, "position") or 1)
                    t = _start(start) + dt.timedelta(minutes=(pos - 1) * step)
                    key = (r.node_id, t, psr)
                    cand = ((r.landed_at, r.payload_id, float(q)), float(q))
                    if key not in best or cand[0] < best[key][0]:
                        best[key] = cand
    rows = [(k[0], k[1], k[2], v[1], k[2] in RENEWABLE) for k, v in best.items()]
    return pd.DataFrame(rows, columns=["node_id", "timestamp_utc", "psr_type", "mw", "is_renewable"])


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_price_documents_match_brute_force(spark, request, which):
    base = request.getfixturevalue(which)
    got = PL.ingest_price_documents(tables.landed_payloads(spark, base)).toPandas()
    assert compare_frames(got, brute_price_documents(_rows(spark, base, "price_xml"))) == []


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_generation_documents_match_brute_force(spark, request, which):
    base = request.getfixturevalue(which)
    got = PL.ingest_generation_documents(tables.landed_payloads(spark, base)).drop("source").toPandas()
    assert compare_frames(got, brute_generation_documents(_rows(spark, base, "generation_xml"))) == []


def test_cut_off_documents_are_skipped_and_quarantined(spark):
    # Made-up payloads for the test: one well-formed price document and the same one cut off.
    doc = ("<?xml version='1.0'?><Publication_MarketDocument xmlns='urn:x'><TimeSeries><Period>"
           "<timeInterval><start>2026-03-01T23:00Z</start></timeInterval><resolution>PT15M</resolution>"
           "<Point><position>1</position><price.amount>10</price.amount></Point>"
           "<Point><position>2</position><price.amount>-1.5</price.amount></Point>"
           "<Point><position>3</position></Point>"
           "<Point><position>4</position><price.amount>250</price.amount></Point>"
           "</Period></TimeSeries></Publication_MarketDocument>")
    land = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = [(1, "price_xml", "DE_LU", 5, 1, land, land, doc), (2, "price_xml", "DE_LU", 6, 1, land, land, doc[:200]),
            (3, "price_pairs", "DE_LU", 5, 1, land, land, '{"series": [[1, 2.0], [2'),
            (4, "price_pairs", "DE_LU", 5, 1, land, land, '{"series": [[1767225600000, 1.234], [1767229200000, null]]}')]
    schema = "payload_id bigint, feed string, zone string, node_id bigint, batch_id bigint, landed_at timestamp, covers_from timestamp, payload string"
    payloads = spark.createDataFrame(rows, schema)
    pts = PL.ingest_price_documents(payloads).orderBy("timestamp_utc").collect()
    assert [(p.node_id, p.timestamp_utc.minute, p.price_eur_mwh, p.currency) for p in pts] == [
        (5, 0, 10.0, "EUR"), (5, 15, -1.5, "EUR"), (5, 45, 250.0, "EUR")]
    assert sorted(r.payload_id for r in PL.malformed_payloads(payloads).collect()) == [2, 3]
    pairs = PL.ingest_pair_series(payloads).collect()
    assert [(p.node_id, p.value) for p in pairs] == [(5, 1.23)]


def test_latest_blocks_keeps_repeated_landings(spark):
    land = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    weeks = [land + dt.timedelta(days=7 * i) for i in range(4)]
    rows = [(i, "price_pairs", "DE_LU", 1, 1, land, w, "{}") for i, w in enumerate(weeks)]
    rows.append((10, "price_pairs", "DE_LU", 1, 2, land, weeks[3], "{}"))  # the newest block landed again
    schema = "payload_id bigint, feed string, zone string, node_id bigint, batch_id bigint, landed_at timestamp, covers_from timestamp, payload string"
    out = PL.latest_blocks(spark.createDataFrame(rows, schema), n=2).collect()
    assert sorted((r.payload_id, r.block_rank) for r in out) == [(2, 2), (3, 1), (10, 1)]
