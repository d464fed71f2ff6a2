"""Generation mix jobs and the merged price-and-generation dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.functions.codes import UNKNOWN, source_name
from gridlens.functions.rounding import pct, rnd
from gridlens.operators import features as FT
from gridlens.operators import generation as G
from gridlens.operators import prices as P
from gridlens.operators import timeseries as TS
from gridlens.plans import sql as S
from gridlens.session import work_folder
from gridlens.sources import tables
from gridlens.sources.sinks import write_partitioned

RENEWABLE_SQL_LIST = "('B01', 'B09', 'B10', 'B11', 'B12', 'B15', 'B16', 'B18', 'B19')"

SOURCE_MEANS_CTE = """
sm AS (SELECT node_id, timestamp_utc, coalesce(psr_type, 'Unknown') AS psr_type, avg(quantity_mw) AS mw
       FROM generation_readings WHERE quantity_mw IS NOT NULL GROUP BY 1, 2, 3)"""

MIX_CTE = SOURCE_MEANS_CTE + f""",
mix AS (SELECT node_id, timestamp_utc,
               coalesce(sum(mw) FILTER (WHERE psr_type IN {RENEWABLE_SQL_LIST}), 0.0) AS total_renewable_mw,
               sum(mw) AS total_generation_mw
        FROM sm GROUP BY 1, 2)"""


def generation_by_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean MW per node, timestamp and named source, with the renewable flag."""
    return G.generation_by_source(tables.generation_readings(spark, base_dir))


GENERATION_BY_SOURCE_SQL = "WITH " + SOURCE_MEANS_CTE + """
SELECT node_id, timestamp_utc,
       CASE psr_type WHEN 'B01' THEN 'Biomass' WHEN 'B02' THEN 'Fossil Brown Coal/Lignite'
         WHEN 'B03' THEN 'Fossil Coal-derived Gas' WHEN 'B04' THEN 'Fossil Gas' WHEN 'B05' THEN 'Fossil Hard Coal'
         WHEN 'B06' THEN 'Fossil Oil' WHEN 'B09' THEN 'Geothermal' WHEN 'B10' THEN 'Hydro Pumped Storage'
         WHEN 'B11' THEN 'Hydro Run-of-river' WHEN 'B12' THEN 'Hydro Water Reservoir' WHEN 'B14' THEN 'Nuclear'
         WHEN 'B15' THEN 'Other Renewable' WHEN 'B16' THEN 'Solar' WHEN 'B17' THEN 'Waste'
         WHEN 'B18' THEN 'Wind Offshore' WHEN 'B19' THEN 'Wind Onshore' WHEN 'B20' THEN 'Other'
         ELSE psr_type END AS source,
       mw, psr_type IN """ + RENEWABLE_SQL_LIST + """ AS is_renewable
FROM sm"""


def generation_mix(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Per node and timestamp: total and renewable generation and the renewable share."""
    out = G.generation_mix(tables.generation_readings(spark, base_dir))
    if output:
        write_partitioned(out.withColumn("date", F.to_date("timestamp_utc")), output, ["date"])
    return out


GENERATION_MIX_SQL = "WITH " + MIX_CTE + f"""
SELECT node_id, timestamp_utc, total_renewable_mw, total_generation_mw,
       CASE WHEN total_generation_mw <> 0
            THEN {S.rnd('total_renewable_mw / total_generation_mw * 100.0', 1)} END AS renewable_share_pct
FROM mix"""


def store_wide_mix(readings: DataFrame, path: str) -> DataFrame:
    """Write the generation mix with one column per named source, by date, and return the whole stored table.

    A landing has columns for the sources that occur in it.  Files of other dates may have fewer or more;
    they read as one table, with nulls where a file lacks a source.
    """
    by_source = G.generation_by_source(readings)
    # The names are the published production types, and any unknown code as it is.
    read = readings.where(F.col("quantity_mw").isNotNull()).select(source_name(F.coalesce("psr_type", F.lit(UNKNOWN))).alias("source"))
    sources = sorted(r[0] for r in read.distinct().collect())
    wide = G.generation_mix_wide(by_source, sources).withColumn("date", F.to_date("timestamp_utc"))
    write_partitioned(wide, path, ["date"])
    table = readings.sparkSession.read.option("mergeSchema", "true").parquet(path)
    totals = ["total_renewable_mw", "total_generation_mw", "renewable_share_pct"]
    known = sorted(set(table.columns) - {"node_id", "timestamp_utc", "date", *totals})
    return table.select("node_id", "timestamp_utc", *[F.col(f"`{c}`") for c in known], *totals)


def generation_mix_wide(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """The stored generation mix with one column per source, as spreadsheets and dashboards read it."""
    return store_wide_mix(tables.generation_readings(spark, base_dir), work_folder(spark, "generation-mix", output))


def merged_dataset(spark: SparkSession, base_dir: str, as_of: str = "2026-01-01T06:00:00Z",
                   gas_price: float = 35.0, efficiency: float = 0.5, output: str | None = None,
                   resample: bool = True) -> DataFrame:
    """Hourly node prices in euro joined with hourly generation totals, with spark spread,
    hourly return and the run stamp (``as_of`` on the Berlin clock).

    Generation is resampled to hours before the join, so quarter-hour readings do not
    repeat a price four times (``resample=False`` reproduces that join on raw generation
    timestamps).  Both sides are aggregated by (node_id, hour) and the join reuses that
    partitioning.
    """
    hourly = P.hourly_prices(tables.dayahead_prices(spark, base_dir), euro=True).select(
        "node_id", "timestamp_h", rnd("price", 2).alias("price_eur_mwh")
    )
    mix = G.generation_mix(tables.generation_readings(spark, base_dir))
    joined = G.join_price_generation(hourly, mix, resample=resample)
    out = FT.spark_spread(joined, gas=gas_price, efficiency=efficiency)
    out = FT.stamp_run(TS.returns_pct(out, value="price_eur_mwh"), as_of)
    if output:
        write_partitioned(out.withColumn("date", F.to_date("timestamp_h")), output, ["date"])
    return out


MERGED_DATASET_SQL = "WITH " + S.HOURLY_EURO_PRICES + ", " + MIX_CTE + f""",
gh AS (SELECT node_id, date_trunc('hour', timezone('UTC', timestamp_utc)) AS th,
              avg(total_generation_mw) AS total_generation_mw, avg(total_renewable_mw) AS total_renewable_mw
       FROM mix GROUP BY 1, 2),
j AS (SELECT h.node_id, h.th, {S.rnd('h.price', 2)} AS price_eur_mwh, g.total_generation_mw, g.total_renewable_mw
      FROM hourly h LEFT JOIN gh g ON h.node_id = g.node_id AND h.th = g.th)
SELECT node_id, {S.instant('th')} AS timestamp_h, price_eur_mwh, total_generation_mw, total_renewable_mw,
       35.0 AS gas_price_eur_mwh_mock, {S.rnd('price_eur_mwh - 70.0', 2)} AS spark_spread_eur_mwh,
       {S.rnd('price_eur_mwh - 70.0', 2)} > 0 AS spark_spread_positive,
       CASE WHEN lag(price_eur_mwh) OVER w = 0 THEN NULL
            ELSE (price_eur_mwh / lag(price_eur_mwh) OVER w - 1.0) * 100.0 END AS price_return_pct,
       '2026-01-01 07:00' AS last_updated
FROM j WINDOW w AS (PARTITION BY node_id ORDER BY th)"""


def generation_share_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily shape of the mix: per node and UTC hour of day, the mean renewable share and
    mean total generation over the node's timestamps in that hour, 1 dp."""
    mix = G.generation_mix(tables.generation_readings(spark, base_dir))
    agg = mix.groupBy("node_id", F.hour("timestamp_utc").cast("int").alias("hour")).agg(
        F.avg(pct(F.col("total_renewable_mw"), F.col("total_generation_mw"))).alias("share"),
        F.avg("total_generation_mw").alias("total"),
        F.count(F.lit(1)).alias("timestamps"),
    )
    return agg.select("node_id", "hour", rnd("share", 1).alias("avg_renewable_share_pct"),
                      rnd("total", 1).alias("avg_total_generation_mw"),
                      F.col("timestamps").cast("bigint").alias("timestamps"))


GENERATION_SHARE_PROFILE_SQL = "WITH " + MIX_CTE + f""",
s AS (SELECT node_id, timestamp_utc, total_generation_mw,
             CASE WHEN total_generation_mw <> 0
                  THEN total_renewable_mw / total_generation_mw * 100.0 END AS share
      FROM mix)
SELECT node_id, CAST(hour(timezone('UTC', timestamp_utc)) AS INTEGER) AS hour,
       {S.rnd('avg(share)', 1)} AS avg_renewable_share_pct, {S.rnd('avg(total_generation_mw)', 1)} AS avg_total_generation_mw,
       count(*) AS timestamps
FROM s GROUP BY 1, 2"""
