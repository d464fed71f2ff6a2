"""Readers for the landed market tables.

Every table lives as ``<base_dir>/<name>.parquet``.  Readers select only the columns a
job needs so that Parquet column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from gridlens.session import ensure_utc

TABLES = (
    "grid_nodes",
    "bidding_zones",
    "dayahead_prices",
    "generation_readings",
    "landed_payloads",
    "intraday_trades",
    "realtime_generation",
    "realtime_consumption",
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one landed table, optionally projected to ``columns``."""
    ensure_utc(spark)
    df = spark.read.parquet(table_path(base_dir, name))
    return df.select(*columns) if columns else df


def dayahead_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "dayahead_prices")


def generation_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "generation_readings")


def landed_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "landed_payloads")


def intraday_trades(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "intraday_trades")


def realtime_generation(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "realtime_generation")


def realtime_consumption(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "realtime_consumption")


def read_series_csv(spark: SparkSession, path: str, schema: StructType | str, timestamp_cols: list[str] = (),
                    fmt: str | None = None) -> DataFrame:
    """Read the columns of ``schema`` from a CSV series export with a header row, by name.

    The ``timestamp_cols`` are parsed with ``try_to_timestamp`` (ISO text with an offset such as ``+01:00``
    becomes the instant).  Values that can't be read are null, as are columns that the export lacks.  A
    missing file gives an empty table of that schema.
    """
    ensure_utc(spark)
    struct = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    try:
        text = spark.read.option("header", "true").csv(path)
    except AnalysisException:
        return spark.createDataFrame([], struct)

    def value(field):
        if field.name not in text.columns:
            return F.lit(None).cast(field.dataType)
        if field.name in timestamp_cols:
            return F.try_to_timestamp(F.col(field.name), *([F.lit(fmt)] if fmt else []))
        return F.col(field.name).try_cast(field.dataType)

    return text.select(*[value(f).alias(f.name) for f in struct])


def union_feeds(*dfs: DataFrame) -> DataFrame:
    """Union by column name across zones, feeds or time chunks; columns missing in one part
    are null there.  Parts that failed upstream are simply not passed."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
