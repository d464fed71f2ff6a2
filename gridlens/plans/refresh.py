"""The daily refresh: every stored table of the market pipeline, in dependency order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.operators import profiles, risk
from gridlens.plans import generation, history, ingest
from gridlens.session import work_folder
from gridlens.sources.sinks import write_partitioned, write_table


def summary_of_merged(merged: DataFrame) -> DataFrame:
    """Daily summary from the stored hourly euro prices."""
    return profiles.daily_summary(merged.select("node_id", "timestamp_h", F.col("price_eur_mwh").alias("price")))


def risk_of_merged(merged: DataFrame) -> DataFrame:
    """Value at risk and its tail mean from the stored hourly returns."""
    return risk.var_cvar(merged.select("node_id", F.col("price_return_pct").alias("ret")))


#: Tables built from the landed feeds, in order, with their job and the column that dates a row.
LANDED = (
    ("price_history", history.price_history_refresh, "timestamp"),
    ("zone_prices", ingest.zone_price_ingest, "timestamp_utc"),
    ("generation_mix", generation.generation_mix, "timestamp_utc"),
    ("merged_dataset", generation.merged_dataset, "timestamp_h"),
)
#: Tables built from the merged dataset that the same run has stored.
DERIVED = (("daily_summary", summary_of_merged), ("return_var_cvar", risk_of_merged))


def daily_refresh_run(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write all tables of the refresh and report ``step``, ``position`` and ``rows`` of each stored one.

    Tables go to ``output_dir/<step>``; those with a date are partitioned by it, and a rerun replaces
    the dates it has rows for.  The daily summary and the risk figures are computed from the stored
    merged dataset.  Without ``output_dir`` the run gets a new folder below ``spark.checkpoint.dir``.
    """
    output_dir = work_folder(spark, "refresh", output_dir)

    def store(df: DataFrame, name: str) -> DataFrame:
        path = f"{output_dir}/{name}"
        if "date" in df.columns:
            write_partitioned(df, path, ["date"])
        else:
            write_table(df, path)
        return spark.read.schema(df.schema).parquet(path)  # readable without any row, too

    tables = {}
    for name, job, moment in LANDED:
        df = job(spark, base_dir)
        tables[name] = store(df if "date" in df.columns else df.withColumn("date", F.to_date(moment)), name)
    for name, job in DERIVED:
        tables[name] = store(job(tables["merged_dataset"]), name)
    counts = [(name, position, df.count()) for position, (name, df) in enumerate(tables.items(), 1)]
    return spark.createDataFrame(counts, "step string, position int, rows bigint")
