"""Streams and stored-table merges: restart, replay and late data."""

import os

import pandas as pd
from pyspark.sql import functions as F

from gridlens.operators import prices as P
from gridlens.plans import history
from gridlens.sources import payloads as PL
from gridlens.sources import tables
from gridlens.sources.sinks import upsert_latest_prices
from gridlens.streaming import refresh
from gridlens.testing import compare_frames


def _stage_landings(spark, base, folder, parts=3):
    """Split the landed payloads into ``parts`` files by landing time, oldest first."""
    from pyspark.sql import Window

    p = tables.landed_payloads(spark, base)
    ordered = p.withColumn("_i", F.row_number().over(Window.orderBy("landed_at", "payload_id")) - 1)
    n = p.count()
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        part = ordered.where((F.col("_i") >= lo) & (F.col("_i") < hi)).drop("_i")
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"landing={i}"))
    return folder


def _restage(src_folder, i, dest_folder):
    os.makedirs(dest_folder, exist_ok=True)
    d = os.path.join(src_folder, f"landing={i}")
    for f in os.listdir(d):
        if f.endswith(".parquet"):
            os.link(os.path.join(d, f), os.path.join(dest_folder, f"landing{i}-{f}"))


def test_price_history_stream_equals_batch_after_restarts(spark, sf001, scratch):
    staged = _stage_landings(spark, sf001, os.path.join(scratch, "staged"))
    landing = os.path.join(scratch, "landing")
    work = os.path.join(scratch, "ph_stream")
    for i in range(3):
        # Each run is a restart over the files landed so far.
        _restage(staged, i, landing)
        refresh.run_price_history_stream(spark, landing, work_dir=work, max_files=1)
    # A further run with nothing new changes nothing.
    refresh.run_price_history_stream(spark, landing, work_dir=work)
    got = spark.read.parquet(f"{work}/history").select(*refresh.STREAM_HISTORY_COLUMNS).toPandas()
    want = history.price_history_refresh(spark, sf001).select(*refresh.STREAM_HISTORY_COLUMNS).toPandas()
    assert compare_frames(got, want) == []


def test_zone_price_stream_equals_batch(spark, sf001, scratch):
    staged = os.path.join(scratch, "staged")
    if not os.path.isdir(staged):
        _stage_landings(spark, sf001, staged)
    landing = os.path.join(scratch, "landing_zone")
    work = os.path.join(scratch, "zp_stream")
    for i in range(3):
        _restage(staged, i, landing)
        refresh.run_zone_price_stream(spark, landing, work_dir=work, max_files=1)
    cols = ["node_id", "zone", "timestamp_utc", "price_eur_mwh", "currency", "unit"]
    got = spark.read.parquet(f"{work}/prices").select(*cols).toPandas()
    want = PL.ingest_price_documents(tables.landed_payloads(spark, sf001)).select(*cols).toPandas()
    assert compare_frames(got, want) == []
    bad = spark.read.parquet(f"{work}/quarantine").count()
    assert bad == PL.malformed_payloads(tables.landed_payloads(spark, sf001).where("feed = 'price_xml'")).count()


def test_incremental_history_refresh_keeps_stored_values_and_is_idempotent(spark, sf001, scratch):
    payloads = tables.landed_payloads(spark, sf001).where("feed = 'price_pairs'")
    cut = payloads.approxQuantile("payload_id", [0.5], 0.0)[0]
    store = os.path.join(scratch, "history_store")
    first = payloads.where(F.col("payload_id") <= cut)
    second = payloads.where(F.col("payload_id") > cut)
    history.refresh_price_history(spark, first, store)
    history.refresh_price_history(spark, second, store)
    history.refresh_price_history(spark, second, store)  # replay
    got = spark.read.parquet(f"{store}/history").drop("date").toPandas()
    want = history.price_history_refresh(spark, sf001).drop("date").toPandas()
    assert compare_frames(got, want) == []


def test_upsert_in_landing_order_equals_latest_revision(spark, sf001, scratch):
    raw = tables.dayahead_prices(spark, sf001)
    store = os.path.join(scratch, "upsert_store")
    q = raw.approxQuantile("batch_id", [0.33, 0.66], 0.0)
    batches = [raw.where(F.col("batch_id") <= q[0]), raw.where((F.col("batch_id") > q[0]) & (F.col("batch_id") <= q[1])),
               raw.where(F.col("batch_id") > q[1])]
    for b in batches:
        upsert_latest_prices(spark, b, store)
    upsert_latest_prices(spark, batches[1], store)  # replaying a batch changes nothing
    cols = ["node_id", "zone", "timestamp_utc", "price", "currency", "batch_id", "landed_at"]
    got = spark.read.parquet(store).select(*cols).toPandas()
    want = P.settle_latest(raw).select(*cols).toPandas()
    assert isinstance(got, pd.DataFrame) and compare_frames(got, want) == []
