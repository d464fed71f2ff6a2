"""Generation mix from long generation readings.

Readings are long: one row per node, interval, production type and flow direction, with
exact repeats and both directions for pumped storage.  The mix is two nested aggregates
(per source, then per interval).  Nearly every reading is a group of its own, so the rows are
dealt by node and interval first: aggregating them where they are read would hold all groups of
a file in one task, however large it is.  One shuffle serves both aggregates, and a node with a
large share of the rows is spread over its intervals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.functions.codes import RENEWABLE_CODES, UNKNOWN, is_renewable, source_name
from gridlens.functions.rounding import pct, rnd


def source_means(readings: DataFrame) -> DataFrame:
    """Mean non-null quantity per (node_id, timestamp_utc, psr_type), whatever the flow
    direction; a missing type is ``Unknown``.  Repeated rows count as rows."""
    r = readings.where(F.col("quantity_mw").isNotNull()).select(
        "node_id", "timestamp_utc", F.coalesce(F.col("psr_type"), F.lit(UNKNOWN)).alias("psr_type"), "quantity_mw"
    )
    # A fixed number of tasks, as few large ones would each hold many groups.
    tasks = int(readings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return r.repartition(tasks, "node_id", "timestamp_utc").groupBy("node_id", "timestamp_utc", "psr_type").agg(
        F.avg("quantity_mw").alias("mw")
    )


def generation_by_source(readings: DataFrame) -> DataFrame:
    """Long generation mix: mean MW per node, timestamp and named source."""
    m = source_means(readings)
    return m.select(
        "node_id",
        "timestamp_utc",
        source_name("psr_type").alias("source"),
        "mw",
        is_renewable("psr_type").alias("is_renewable"),
    )


def mix_totals(per_type: DataFrame, renewable=RENEWABLE_CODES, double_count: bool = False) -> DataFrame:
    """Totals per (node_id, timestamp_utc) from per-type means (``psr_type, mw``).

    ``total_generation_mw`` sums every type once; with ``double_count=True`` the renewable
    subtotal is added again, as a spreadsheet that sums all numeric columns would.
    """
    ren = F.when(is_renewable("psr_type", renewable), F.col("mw")).otherwise(F.lit(0.0))
    agg = per_type.groupBy("node_id", "timestamp_utc").agg(
        F.sum("mw").alias("total"), F.sum(ren).alias("total_renewable_mw")
    )
    total = F.col("total") + F.col("total_renewable_mw") if double_count else F.col("total")
    return agg.select(
        "node_id",
        "timestamp_utc",
        "total_renewable_mw",
        total.alias("total_generation_mw"),
    ).withColumn(
        "renewable_share_pct",
        F.when(F.col("total_generation_mw") != 0, rnd(pct(F.col("total_renewable_mw"), F.col("total_generation_mw")), 1)),
    )


def generation_mix(readings: DataFrame, double_count: bool = False) -> DataFrame:
    """Per node and timestamp: total, renewable total and renewable share (1 dp)."""
    return mix_totals(source_means(readings), double_count=double_count)


def hourly_generation(mix: DataFrame) -> DataFrame:
    """Mix totals averaged over the timestamps of each UTC hour (quarter-hours to hours)."""
    return mix.groupBy("node_id", F.date_trunc("hour", "timestamp_utc").alias("timestamp_h")).agg(
        F.avg("total_generation_mw").alias("total_generation_mw"),
        F.avg("total_renewable_mw").alias("total_renewable_mw"),
    )


def join_price_generation(hourly: DataFrame, mix: DataFrame, resample: bool = True) -> DataFrame:
    """Left join of hourly prices (``node_id, timestamp_h, ...``) with generation totals.

    With ``resample`` (the default) the mix is averaged to hours first, one generation row
    per price hour.  ``resample=False`` joins every generation timestamp on its hour bucket,
    so with quarter-hour generation each price hour appears four times, as a join on the
    raw feed resolution would.
    """
    if resample:
        gen = hourly_generation(mix)
    else:
        gen = mix.select(
            "node_id", F.date_trunc("hour", "timestamp_utc").alias("timestamp_h"),
            "total_generation_mw", "total_renewable_mw",
        )
    return hourly.join(gen, ["node_id", "timestamp_h"], "left").select(
        *hourly.columns, "total_generation_mw", "total_renewable_mw"
    )


def generation_mix_wide(by_source: DataFrame, sources: list[str]) -> DataFrame:
    """Wide generation mix: one row per node and timestamp, one MW column per source name in
    ``sources`` (explicit, so the schema does not depend on the data), plus totals."""
    cols = [F.max(F.when(F.col("source") == s, F.col("mw"))).alias(s) for s in sources]
    ren = F.sum(F.when(F.col("is_renewable"), F.col("mw")).otherwise(F.lit(0.0)))
    out = by_source.groupBy("node_id", "timestamp_utc").agg(
        *cols, ren.alias("total_renewable_mw"), F.sum("mw").alias("total_generation_mw")
    )
    share = F.when(F.col("total_generation_mw") != 0, rnd(pct(F.col("total_renewable_mw"), F.col("total_generation_mw")), 1))
    return out.withColumn("renewable_share_pct", share)
