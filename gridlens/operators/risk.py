"""Risk figures and back-tests over hourly price series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.rounding import denoise, pct, rnd


def var_cvar(returns: DataFrame, keys=("node_id",), value: str = "ret", confidence: float = 0.95,
             digits: int = 2) -> DataFrame:
    """Historical value at risk and conditional value at risk per key.

    The n non-null values are sorted ascending and ``i = floor((1 - c) * n)`` is computed in
    double arithmetic.  VaR is the value at 0-based position i; CVaR is the mean of the i
    values before it (null when i = 0).  Both are signed.  One sort per key, inside the
    key's partition; keys are hourly series, bounded by the calendar.
    """
    v = F.col(value)
    r = returns.where(v.isNotNull())
    w = Window.partitionBy(*keys)
    r = r.select(*keys, value, F.row_number().over(w.orderBy(v)).alias("rn"), F.count(F.lit(1)).over(w).alias("n"))
    i = F.floor(F.lit(1.0 - confidence) * F.col("n"))
    r = r.withColumn("i", i)
    agg = r.groupBy(*keys).agg(
        F.max("n").cast("bigint").alias("n_returns"),
        F.max(F.when(F.col("rn") == F.col("i") + 1, v)).alias("var"),
        F.avg(F.when(F.col("rn") <= F.col("i"), v)).alias("cvar"),
    )
    pc = int(round(confidence * 100))
    return agg.select(*keys, "n_returns", rnd("var", digits).alias(f"var_{pc}"), rnd("cvar", digits).alias(f"cvar_{pc}"))


def hour_pair_backtest(hourly: DataFrame, buy_hour: int = 11, sell_hour: int = 17, commission: float = 0.5,
                       min_spread: float = 10.0) -> DataFrame:
    """Buy at ``buy_hour`` and sell at ``sell_hour`` every UTC day with both prices.

    Written as a conditional aggregate per node and date rather than a self-join of two hour
    slices.  ``flagged`` marks days whose realised |P&L| exceeds ``min_spread``; it looks at
    the outcome of the same day, a known look-ahead, so it is not a tradable signal.
    """
    date = F.col("date") if "date" in hourly.columns else F.to_date("timestamp_h").alias("date")
    h = hourly.where(F.hour("timestamp_h").isin(buy_hour, sell_hour)).select(
        "node_id", date, F.hour("timestamp_h").alias("hour"), "price"
    )
    d = h.groupBy("node_id", "date").agg(
        F.max(F.when(F.col("hour") == buy_hour, F.col("price"))).alias("buy_price"),
        F.max(F.when(F.col("hour") == sell_hour, F.col("price"))).alias("sell_price"),
    ).where(F.col("buy_price").isNotNull() & F.col("sell_price").isNotNull())
    d = d.withColumn("daily_pnl", denoise(F.col("sell_price") - F.col("buy_price")))
    w = Window.partitionBy("node_id").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return d.select(
        "node_id",
        "date",
        "buy_price",
        "sell_price",
        "daily_pnl",
        F.sum("daily_pnl").over(w).alias("cum_pnl"),
        (F.col("daily_pnl") - F.lit(2 * commission)).alias("real_pnl"),
        (F.abs("daily_pnl") > min_spread).alias("flagged"),
    )


def backtest_summary(trades: DataFrame) -> DataFrame:
    """Per node: days, wins, losses, win rate (1 dp), total, best and worst day, and the
    count and net P&L of the flagged days."""
    p = F.col("daily_pnl")
    agg = trades.groupBy("node_id").agg(
        F.count(p).alias("days"),
        F.count_if(p > 0).alias("wins"),
        F.count_if(p < 0).alias("losses"),
        F.sum(p).alias("total_pnl"),
        F.max(p).alias("best_day"),
        F.min(p).alias("worst_day"),
        F.count_if(F.col("flagged")).alias("flagged_trades"),
        F.coalesce(F.sum(F.when(F.col("flagged"), F.col("real_pnl"))), F.lit(0.0)).alias("flagged_net_pnl"),
    )
    return agg.select(
        "node_id",
        F.col("days").cast("bigint").alias("days"),
        F.col("wins").cast("bigint").alias("wins"),
        F.col("losses").cast("bigint").alias("losses"),
        rnd(pct(F.col("wins"), F.col("days")), 1).alias("win_rate_pct"),
        "total_pnl",
        "best_day",
        "worst_day",
        F.col("flagged_trades").cast("bigint").alias("flagged_trades"),
        "flagged_net_pnl",
    )
