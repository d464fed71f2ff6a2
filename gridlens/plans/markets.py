"""Cross-border jobs: zone alignment, correlation, spreads, arbitrage and the zone matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.operators import markets as M
from gridlens.operators import prices as P
from gridlens.plans import sql as S
from gridlens.sources import tables
from gridlens.sources.sinks import write_table


def aligned_zone_hours(spark: SparkSession, base_dir: str, zones=M.CROSS_BORDER_ZONES) -> DataFrame:
    """Hourly zone prices on the hours in which all ``zones`` have a price."""
    raw = tables.dayahead_prices(spark, base_dir)
    return M.align_zones(P.zone_hourly_prices(raw, list(zones)), zones)


ALIGNED_ZONE_HOURS_SQL = "WITH " + S.ALIGNED_ZONES + f"""
SELECT {S.instant('th')} AS timestamp_h, zone, price FROM aligned"""


def zone_spreads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spread of each zone against the German base on the common hours."""
    return M.zone_spreads(aligned_zone_hours(spark, base_dir))


ZONE_SPREADS_SQL = "WITH " + S.ALIGNED_ZONES + f"""
SELECT {S.instant('th')} AS timestamp_h, zone, spread FROM spreads"""


def zone_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation matrix of hourly prices of the five zones, 2 dp."""
    return M.zone_correlation(aligned_zone_hours(spark, base_dir))


ZONE_CORRELATION_SQL = "WITH " + S.ALIGNED_ZONES + f""",
p AS (SELECT a.zone AS zone_a, b.zone AS zone_b, a.price AS x, b.price AS y
      FROM aligned a JOIN aligned b ON a.th = b.th),
c AS (SELECT zone_a, zone_b,
             CASE WHEN stddev_samp(x) * stddev_samp(y) > 0
                  THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS r
      FROM p GROUP BY 1, 2)
SELECT zone_a, zone_b, {S.rnd('r', 2)} AS corr FROM c"""


def arbitrage_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profitable trade direction per common hour and zone, 5 EUR/MWh transmission cost."""
    return M.arbitrage_windows(zone_spreads(spark, base_dir))


ARBITRAGE_WINDOWS_SQL = "WITH " + S.ALIGNED_ZONES + f"""
SELECT {S.instant('th')} AS timestamp_h, zone, spread,
       CASE WHEN spread > 5 THEN 'base_to_zone' WHEN spread < -5 THEN 'zone_to_base' ELSE 'none' END AS direction
FROM spreads"""


def arbitrage_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per zone: mean spread, share of hours open in each direction, largest |spread|."""
    return M.arbitrage_statistics(zone_spreads(spark, base_dir))


ARBITRAGE_STATISTICS_SQL = "WITH " + S.ALIGNED_ZONES + f"""
SELECT zone, count(*) AS hours, avg(spread) AS avg_spread,
       {S.pct('count(*) FILTER (WHERE spread > 5)', 'count(*)')} AS base_to_zone_pct,
       {S.pct('count(*) FILTER (WHERE spread < -5)', 'count(*)')} AS zone_to_base_pct,
       max(abs(spread)) AS max_abs_spread
FROM spreads GROUP BY zone"""


def arbitrage_pnl(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly theoretical and realistic import profit with running totals (100 MW)."""
    return M.arbitrage_pnl(zone_spreads(spark, base_dir))


PNL_CTE = S.ALIGNED_ZONES + """,
pnl AS (SELECT th, zone, spread,
               CASE WHEN spread < -5 THEN abs(spread) * 100.0 ELSE 0.0 END AS theoretical_pnl,
               CASE WHEN spread < -30 THEN abs(spread) * 100.0 * 0.3 ELSE 0.0 END AS realistic_pnl
        FROM spreads)"""

ARBITRAGE_PNL_SQL = "WITH " + PNL_CTE + f"""
SELECT {S.instant('th')} AS timestamp_h, zone, spread, theoretical_pnl, realistic_pnl,
       sum(theoretical_pnl) OVER w AS cum_theoretical, sum(realistic_pnl) OVER w AS cum_realistic
FROM pnl WINDOW w AS (PARTITION BY zone ORDER BY th ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""


def daily_arbitrage_pnl(spark: SparkSession, base_dir: str) -> DataFrame:
    """Realistic arbitrage profit per zone and UTC date, zero on days without trades."""
    return M.daily_arbitrage_pnl(arbitrage_pnl(spark, base_dir))


DAILY_ARBITRAGE_PNL_SQL = "WITH " + PNL_CTE + """,
d AS (SELECT zone, CAST(th AS DATE) AS date, realistic_pnl FROM pnl),
span AS (SELECT zone, min(date) AS lo, max(date) AS hi FROM d GROUP BY zone),
cal AS (SELECT zone, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM span),
s AS (SELECT zone, date, sum(realistic_pnl) AS pnl FROM d GROUP BY 1, 2)
SELECT cal.zone, cal.date, coalesce(s.pnl, 0.0) AS pnl FROM cal LEFT JOIN s USING (zone, date)"""


def arbitrage_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per zone: trades, totals, daily means and the reduction due to friction."""
    return M.arbitrage_summary(arbitrage_pnl(spark, base_dir))


ARBITRAGE_SUMMARY_SQL = "WITH " + PNL_CTE + """,
a AS (SELECT zone, CAST(date_diff('day', min(CAST(th AS DATE)), max(CAST(th AS DATE))) + 1 AS BIGINT) AS days,
             count(*) FILTER (WHERE theoretical_pnl <> 0) AS theoretical_trades,
             sum(theoretical_pnl) AS theoretical_total,
             count(*) FILTER (WHERE realistic_pnl <> 0) AS realistic_trades,
             sum(realistic_pnl) AS realistic_total
      FROM pnl GROUP BY zone)
SELECT zone, days, theoretical_trades, theoretical_total, theoretical_total / days AS theoretical_daily,
       realistic_trades, realistic_total, realistic_total / days AS realistic_daily,
       CASE WHEN theoretical_total <> 0 THEN (1.0 - realistic_total / theoretical_total) * 100.0 END AS reduction_pct
FROM a"""


def zone_price_matrix(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Hourly matrix of the six zones' mean prices with max, min, spread, cheapest and
    dearest zone.  With ``output`` it is written as CSV with a header, for export."""
    raw = tables.dayahead_prices(spark, base_dir)
    out = M.zone_price_matrix(P.zone_hourly_prices(raw, list(M.MATRIX_ZONES)))
    if output:
        write_table(out.orderBy("date", "hour"), output, fmt="csv")
    return out


def _first_zone(target: str) -> str:
    return "CASE " + " ".join(f"WHEN {z} = {target} THEN '{z}'" for z in M.MATRIX_ZONES) + " END"


ZONE_PRICE_MATRIX_SQL = "WITH " + S.CLEAN_PRICES + """,
zh AS (SELECT zone, date_trunc('hour', timezone('UTC', timestamp_utc)) AS th,
              (round_even(avg(price) * 1e9, 0) / 1e9) AS price
       FROM clean WHERE zone IN ('DE_LU', 'FR', 'IT_NORD', 'ES', 'NL', 'BE') GROUP BY 1, 2),
w AS (SELECT th, """ + ", ".join(f"max(price) FILTER (WHERE zone = '{z}') AS {z}" for z in M.MATRIX_ZONES) + """
      FROM zh GROUP BY th),
m AS (SELECT *, greatest(""" + ", ".join(M.MATRIX_ZONES) + """) AS max_price,
             least(""" + ", ".join(M.MATRIX_ZONES) + f""") AS min_price FROM w)
SELECT CAST(th AS DATE) AS date, CAST(hour(th) AS INTEGER) AS hour, {", ".join(M.MATRIX_ZONES)},
       max_price, min_price, {S.rnd('max_price - min_price', 2)} AS price_spread,
       {_first_zone('min_price')} AS cheapest, {_first_zone('max_price')} AS most_expensive
FROM m"""


def cross_border_study(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole cross-border study in one job, as a long findings table.

    Statistics per zone, the correlation with the base, the spread and trade statistics and
    the arbitrage profit summary, all built on one aligned zone table, become
    ``(section, zone, metric, value)`` rows.
    """
    from gridlens.functions.rounding import safe_corr

    aligned = aligned_zone_hours(spark, base_dir)
    spreads = M.zone_spreads(aligned)
    p = F.col("price")
    stats = aligned.groupBy("zone").agg(
        F.count(p).cast("double").alias("hours"),
        F.avg(p).alias("mean"),
        F.stddev_samp(p).alias("std"),
        F.min(p).alias("min"),
        F.max(p).alias("max"),
        F.count_if(p < 0).cast("double").alias("negative_hours"),
    )
    panel = M.zone_panel(aligned)
    corr = panel.select(
        F.explode(F.array(*[F.struct(F.lit(z).alias("zone"), F.col(z).alias("v")) for z in M.CROSS_BORDER_ZONES]))
        .alias("s"),
        F.col(M.BASE_ZONE).alias("base"),
    ).groupBy(F.col("s.zone").alias("zone")).agg(safe_corr(F.col("s.v"), F.col("base")).alias("corr_with_base"))
    trade = M.arbitrage_statistics(spreads).drop("hours")
    money = M.arbitrage_summary(M.arbitrage_pnl(spreads))

    def melt(df: DataFrame, section: str) -> DataFrame:
        metrics = [c for c in df.columns if c != "zone"]
        return df.select(
            F.lit(section).alias("section"),
            "zone",
            F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                                for m in metrics])).alias("m"),
        ).select("section", "zone", "m.metric", "m.value")

    return (
        melt(stats, "zone_statistics")
        .unionByName(melt(corr, "correlation"))
        .unionByName(melt(trade, "arbitrage_statistics"))
        .unionByName(melt(money, "arbitrage_summary"))
    )
