"""Sinks: partitioned Parquet tables, date-scoped overwrites and keyed merges.

Parquet has no ``MERGE``.  Stored tables are therefore partitioned by date and written with
*dynamic* partition overwrite: a job rewrites exactly the date partitions its rows fall in
and leaves every other partition untouched, which makes reruns and replays idempotent.
When a merge reads the partitions it is about to replace, the merged rows are first
checkpointed to the cluster's shared checkpoint folder so the write no longer depends on
the files it overwrites.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from gridlens.session import checkpoint_dir


def write_partitioned(df: DataFrame, path: str, partition_by: list[str], fmt: str = "parquet") -> None:
    """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

    Rows of a partition are brought together first, so that it gets few files; adaptive execution splits
    large partitions.
    """
    (
        df.hint("rebalance", *[F.col(c) for c in partition_by]).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .format(fmt)
        .save(path)
    )


def write_table(df: DataFrame, path: str, fmt: str = "parquet", header: bool = True) -> None:
    """Overwrite a whole table; CSV gets a header row, for spreadsheet and BI export."""
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", str(header).lower())
    writer.save(path)


def read_stored(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The stored table at ``path``, or ``None`` when nothing was written there yet."""
    try:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)
    except AnalysisException:
        return None


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder (``spark.checkpoint.dir``)."""
    spark = df.sparkSession
    if not checkpoint_dir(spark):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before merging into a stored table")
    return df.checkpoint(eager=True)


def of_dates(stored: DataFrame, rows: DataFrame) -> DataFrame:
    """The stored rows of the dates that occur in ``rows``.

    The dates, which the calendar bounds, are named in the filter, so that no other partition is read.
    """
    dates = [r[0] for r in rows.select("date").distinct().collect()]
    return stored.where(F.col("date").isin(dates))


def merge_by_date(incoming: DataFrame, path: str, moment: str, settle: Callable[[DataFrame], DataFrame]) -> None:
    """Merge rows into the date-partitioned table at ``path``.

    ``settle`` chooses one row per key among the stored and incoming ones of the same UTC dates of
    ``moment``; only these dates are read and rewritten.
    """
    incoming = cut_lineage(settle(incoming).withColumn("date", F.to_date(moment)))
    stored = read_stored(incoming.sparkSession, path, incoming.schema)
    merged = incoming
    if stored is not None:
        both = of_dates(stored, incoming).unionByName(incoming)
        merged = cut_lineage(settle(both.drop("date")).withColumn("date", F.to_date(moment)))
    write_partitioned(merged, path, ["date"])


def upsert_latest_prices(spark: SparkSession, batch: DataFrame, stored_path: str) -> DataFrame:
    """Merge landed price rows into the stored latest-revision table at ``stored_path``.

    For each (node_id, timestamp_utc) the row with the latest landed_at, then highest
    batch_id, then highest price wins, among the stored row and the batch's non-null rows.
    Only the UTC dates the batch touches are read and rewritten; replaying a batch leaves
    the table unchanged.  Returns the whole stored table after the merge.
    """
    from gridlens.operators.prices import settle_latest

    merge_by_date(batch, stored_path, "timestamp_utc", settle_latest)
    schema = settle_latest(batch).withColumn("date", F.to_date("timestamp_utc")).schema
    return spark.read.schema(schema).parquet(stored_path)  # readable without any row, too
