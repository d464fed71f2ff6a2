"""Continuous refreshes over landed payloads.

Landed payload files are read with a file ``readStream`` and each micro-batch is merged
into stored tables in ``foreachBatch``.  Row windows and lags are not supported on
streams, so the merge recomputes them on the stored points.  Progress is checkpointed, and a
merge that is repeated changes nothing, so a replayed batch (after a crash between the write and
the commit) does no harm.

State lives in ``work_dir``; pass the same folder again to go on after a stop.  Without it, a run
starts anew in a folder of its own below the cluster's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.plans import history as H
from gridlens.session import ensure_utc, work_folder
from gridlens.sources import payloads as PL
from gridlens.sources.sinks import merge_by_date, read_stored, write_table
from gridlens.sources.tables import table_path


def payload_stream(spark: SparkSession, source: str, feeds: tuple[str, ...], max_files: int | None = None) -> DataFrame:
    """Stream of landed payload rows of ``feeds`` from the Parquet file or folder ``source``."""
    ensure_utc(spark)
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(_exact_glob(source)).where(F.col("feed").isin(*feeds))


def _exact_glob(path: str) -> str:
    """A glob that matches exactly ``path``: the file source accepts a single landed file
    only through a glob, and a bracketed last character matches just that name."""
    p = path.rstrip("/")
    return f"{p[:-1]}[{p[-1]}]"


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# --- price history -----------------------------------------------------------------------------
def run_price_history_stream(spark: SparkSession, source: str, work_dir: str | None = None,
                             max_files: int | None = None) -> str:
    """Process every landed price block under ``source`` not seen yet; returns the store.

    Each micro-batch is merged into the stored points and history as a landing of its own; see
    :func:`~gridlens.plans.history.merge_history`.
    """
    store = work_folder(spark, "price-history", work_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        H.refresh_price_history(batch.sparkSession, batch, store)

    _run(payload_stream(spark, source, ("price_pairs",), max_files), handle, f"{store}/_checkpoint")
    return store


def price_history_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """The price history refresh as a stream over ``landed_payloads``; after all landed
    rows are processed the stored history equals the batch refresh."""
    store = run_price_history_stream(spark, table_path(base_dir, "landed_payloads"), work_dir)
    hist = read_stored(spark, f"{store}/history")
    if hist is None:
        empty = H.price_history_refresh(spark, base_dir).select(*STREAM_HISTORY_COLUMNS)
        return spark.createDataFrame([], empty.schema)
    return hist.select(*STREAM_HISTORY_COLUMNS)


STREAM_HISTORY_COLUMNS = ["node_id", "timestamp", "price_eur_mwh", "price_ma24h", "price_ma7d", "price_std24h"]


# --- zone prices -------------------------------------------------------------------------------
def run_zone_price_stream(spark: SparkSession, source: str, work_dir: str | None = None,
                          max_files: int | None = None) -> str:
    """Flatten landed price documents as they arrive; malformed ones go to quarantine.

    The long price table keeps, per node and interval, the point of the earliest landed payload.  A
    micro-batch reads and rewrites only the dates that it has points for.
    """
    store = work_folder(spark, "zone-prices", work_dir)

    def settle(points: DataFrame) -> DataFrame:
        return PL.first_landed(points, ["node_id", "timestamp_utc"], ["landed_at", "payload_id", "price_eur_mwh"],
                               ["landed_at", "payload_id", "zone", "price_eur_mwh", "currency", "unit"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_by_date(PL.price_points(batch), f"{store}/prices", "timestamp_utc", settle)
        write_table(PL.malformed_payloads(batch), f"{store}/quarantine/batch={batch_id}")

    _run(payload_stream(spark, source, ("price_xml",), max_files), handle, f"{store}/_checkpoint")
    return store


def zone_price_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """The price-document ingest as a stream over ``landed_payloads``."""
    store = run_zone_price_stream(spark, table_path(base_dir, "landed_payloads"), work_dir)
    cols = ["node_id", "zone", "timestamp_utc", "price_eur_mwh", "currency", "unit"]
    out = read_stored(spark, f"{store}/prices")
    if out is None:
        empty = PL.ingest_price_documents(spark.read.parquet(table_path(base_dir, "landed_payloads"))).select(*cols)
        return spark.createDataFrame([], empty.schema)
    return out.select(*cols)
