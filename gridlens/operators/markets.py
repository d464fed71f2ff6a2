"""Cross-zone operators: aligned zone hours, spreads, correlation, arbitrage and zone matrix.

Zone-level tables are small (zones x hours) after the first aggregate; the expensive part,
settling and averaging the landed rows, runs as partial aggregates keyed by zone and hour,
so a zone holding a large share of the rows is reduced on the map side before it shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.rounding import denoise, pct, rnd

BASE_ZONE = "DE_LU"
# The five zones of the cross-border study, base first.
CROSS_BORDER_ZONES = ("DE_LU", "FR", "NL", "NO2", "PL")
# The six zones of the price matrix, in tie-break order.
MATRIX_ZONES = ("DE_LU", "FR", "IT_NORD", "ES", "NL", "BE")


def align_zones(zone_hourly: DataFrame, zones=CROSS_BORDER_ZONES) -> DataFrame:
    """Keep only the hours in which every zone of ``zones`` has a price."""
    z = zone_hourly.where(F.col("zone").isin(*zones) & F.col("price").isNotNull())
    n = F.count(F.lit(1)).over(Window.partitionBy("timestamp_h"))
    return z.withColumn("_n", n).where(F.col("_n") == len(zones)).drop("_n").select("timestamp_h", "zone", "price")


def zone_spreads(aligned: DataFrame, base: str = BASE_ZONE) -> DataFrame:
    """``price(zone) - price(base)`` for every aligned hour and non-base zone."""
    base_price = F.max(F.when(F.col("zone") == base, F.col("price"))).over(Window.partitionBy("timestamp_h"))
    return (
        aligned.withColumn("_base", base_price)
        .where(F.col("zone") != base)
        .select("timestamp_h", "zone", denoise(F.col("price") - F.col("_base")).alias("spread"))
    )


def zone_panel(aligned: DataFrame, zones=CROSS_BORDER_ZONES) -> DataFrame:
    """Wide form: one row per hour, one price column per zone."""
    cols = [F.max(F.when(F.col("zone") == z, F.col("price"))).alias(z) for z in zones]
    return aligned.groupBy("timestamp_h").agg(*cols)


def zone_correlation(aligned: DataFrame, zones=CROSS_BORDER_ZONES, digits: int = 2) -> DataFrame:
    """Pearson matrix across zones as a long ``(zone_a, zone_b, corr)`` table.

    Each unordered pair is computed once and mirrored, so the matrix is exactly symmetric.
    """
    panel = zone_panel(aligned, zones)
    upper = [(a, b) for i, a in enumerate(zones) for b in zones[i:]]
    # Aligned hours have no nulls, so one deviation per zone serves all its pairs.
    moments = panel.agg(
        *[F.stddev_samp(a).alias(a) for a in zones], *[F.covar_samp(a, b).alias(f"{a}|{b}") for a, b in upper]
    )
    both = lambda a, b: F.nullif(F.col(a) * F.col(b), F.lit(0.0))
    wide = moments.select(*[rnd(F.col(f"`{a}|{b}`") / both(a, b), digits).alias(f"{a}|{b}") for a, b in upper])
    pairs = []
    for i, a in enumerate(zones):
        for j, b in enumerate(zones):
            key = f"{a}|{b}" if i <= j else f"{b}|{a}"
            pairs.append(F.struct(F.lit(a).alias("zone_a"), F.lit(b).alias("zone_b"), F.col(f"`{key}`").alias("corr")))
    return wide.select(F.explode(F.array(*pairs)).alias("p")).select("p.*")


def arbitrage_windows(spreads: DataFrame, cost: float = 5.0) -> DataFrame:
    """Trade direction per hour and zone: base to zone when the zone is dearer by more than
    the transmission cost, zone to base when cheaper by more, else none."""
    s = F.col("spread")
    direction = F.when(s > cost, "base_to_zone").when(s < -cost, "zone_to_base").otherwise("none")
    return spreads.select("timestamp_h", "zone", "spread", direction.alias("direction"))


def arbitrage_statistics(spreads: DataFrame, cost: float = 5.0) -> DataFrame:
    """Per zone: hours, mean spread, share of hours open in each direction, max |spread|."""
    s = F.col("spread")
    n = F.count(s)
    return spreads.groupBy("zone").agg(
        n.cast("bigint").alias("hours"),
        F.avg(s).alias("avg_spread"),
        pct(F.count_if(s > cost), n).alias("base_to_zone_pct"),
        pct(F.count_if(s < -cost), n).alias("zone_to_base_pct"),
        F.max(F.abs(s)).alias("max_abs_spread"),
    )


def arbitrage_pnl(spreads: DataFrame, mw: float = 100.0, cost: float = 5.0, auction: float = 25.0,
                  utilization: float = 0.3, net: bool = False) -> DataFrame:
    """Hourly profit of importing into the base zone, theoretical and realistic.

    Theoretical trades every hour the zone is cheaper by more than ``cost``; realistic
    trades only beyond ``cost + auction`` and at ``utilization`` of capacity.  By default
    costs only gate the trades (gross profit); ``net=True`` subtracts them.
    """
    s = F.col("spread")
    a = F.abs(s)
    theo_gain = (a - cost) if net else a
    real_gain = (a - cost - auction) if net else a
    theo = F.when(s < -cost, theo_gain * mw).otherwise(F.lit(0.0))
    real = F.when(s < -(cost + auction), real_gain * mw * utilization).otherwise(F.lit(0.0))
    w = Window.partitionBy("zone").orderBy("timestamp_h").rowsBetween(Window.unboundedPreceding, 0)
    out = spreads.select("timestamp_h", "zone", "spread", theo.alias("theoretical_pnl"), real.alias("realistic_pnl"))
    return out.select(
        "*",
        F.sum("theoretical_pnl").over(w).alias("cum_theoretical"),
        F.sum("realistic_pnl").over(w).alias("cum_realistic"),
    )


def daily_arbitrage_pnl(pnl: DataFrame) -> DataFrame:
    """Realistic profit per zone and UTC date, every date of the span, 0 without trades."""
    d = pnl.select("zone", F.to_date("timestamp_h").alias("date"), "realistic_pnl")
    sums = d.groupBy("zone", "date").agg(F.sum("realistic_pnl").alias("pnl"))
    span = d.groupBy("zone").agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    cal = span.select("zone", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("date"))
    return cal.join(sums, ["zone", "date"], "left").select(
        "zone", "date", F.coalesce(F.col("pnl"), F.lit(0.0)).alias("pnl")
    )


def arbitrage_summary(pnl: DataFrame, days: int | None = None) -> DataFrame:
    """Per zone: trades, totals and daily means of both strategies, and the reduction of the
    realistic total against the theoretical one.  ``days`` defaults to the calendar span
    of the hours (first to last UTC date, inclusive)."""
    t, r = F.col("theoretical_pnl"), F.col("realistic_pnl")
    date = F.to_date("timestamp_h")
    span = F.datediff(F.max(date), F.min(date)) + 1 if days is None else F.lit(days)
    agg = pnl.groupBy("zone").agg(
        span.cast("bigint").alias("days"),
        F.count_if(t != 0).cast("bigint").alias("theoretical_trades"),
        F.sum(t).alias("theoretical_total"),
        F.count_if(r != 0).cast("bigint").alias("realistic_trades"),
        F.sum(r).alias("realistic_total"),
    )
    return agg.select(
        "zone",
        "days",
        "theoretical_trades",
        "theoretical_total",
        F.try_divide("theoretical_total", F.col("days").cast("double")).alias("theoretical_daily"),
        "realistic_trades",
        "realistic_total",
        F.try_divide("realistic_total", F.col("days").cast("double")).alias("realistic_daily"),
        F.when(
            F.col("theoretical_total") != 0,
            (F.lit(1.0) - F.col("realistic_total") / F.col("theoretical_total")) * 100.0,
        ).alias("reduction_pct"),
    )


def _first_matching(zones, target: Column) -> Column:
    expr = None
    for z in zones:
        cond = F.col(z) == target
        expr = F.when(cond, z) if expr is None else expr.when(cond, z)
    return expr


def zone_price_matrix(zone_hourly: DataFrame, zones=MATRIX_ZONES) -> DataFrame:
    """One row per UTC date and hour: the mean price of each zone, the hour's max and min,
    spread (2 dp), and the cheapest and dearest zone, ties to the earlier zone in ``zones``."""
    z = zone_hourly.where(F.col("zone").isin(*zones))
    cols = [F.max(F.when(F.col("zone") == name, F.col("price"))).alias(name) for name in zones]
    wide = z.groupBy("timestamp_h").agg(*cols)
    mx = F.greatest(*[F.col(n) for n in zones])
    mn = F.least(*[F.col(n) for n in zones])
    wide = wide.select("*", mx.alias("max_price"), mn.alias("min_price"))
    return wide.select(
        F.to_date("timestamp_h").alias("date"),
        F.hour("timestamp_h").cast("int").alias("hour"),
        *zones,
        "max_price",
        "min_price",
        rnd(F.col("max_price") - F.col("min_price"), 2).alias("price_spread"),
        _first_matching(zones, F.col("min_price")).alias("cheapest"),
        _first_matching(zones, F.col("max_price")).alias("most_expensive"),
    )
