"""Row-ordered operators on keyed series: lags, rolling windows, returns, top-k and tails.

Windows are always partitioned by the series key and ordered by time, so one key's series
is sorted inside one task.  Callers apply them to hourly (or daily) series, whose length
per key is bounded by the calendar (8,784 rows per node-year) however many raw rows a
node lands, so a node holding a large share of the landed rows does not make a larger
window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.rounding import rnd


def _w(keys, order):
    return Window.partitionBy(*keys).orderBy(*[F.col(o) for o in order])


def price_lags(df: DataFrame, keys=("node_id",), ts="timestamp_h", value="price",
               lags=(24, 48, 168), prefix="lag_") -> DataFrame:
    """Value ``n`` rows earlier in each key's series (rows, not clock hours)."""
    w = _w(keys, [ts])
    return df.select("*", *[F.lag(value, n).over(w).alias(f"{prefix}{n}") for n in lags])


def rolling_features(df: DataFrame, keys=("node_id",), ts="timestamp", value="price_eur_mwh",
                     digits: int = 2) -> DataFrame:
    """Trailing 24- and 168-row means and 24-row sample deviation, from the first row on."""
    w = _w(keys, [ts])
    w24 = w.rowsBetween(-23, 0)
    w168 = w.rowsBetween(-167, 0)
    v = F.col(value)
    return df.select(
        "*",
        rnd(F.avg(v).over(w24), digits).alias("price_ma24h"),
        rnd(F.avg(v).over(w168), digits).alias("price_ma7d"),
        rnd(F.stddev_samp(v).over(w24), digits).alias("price_std24h"),
    )


def returns_pct(df: DataFrame, keys=("node_id",), ts="timestamp_h", value="price", name="price_return_pct") -> DataFrame:
    """``(value / previous - 1) * 100``; null for the first row and for a zero base."""
    prev = F.lag(value, 1).over(_w(keys, [ts]))
    return df.withColumn(name, (F.try_divide(F.col(value), prev) - F.lit(1.0)) * F.lit(100.0))


def reachable_days(days: DataFrame, rows: int) -> DataFrame:
    """Days on which a window over the last ``rows`` rows before a row can see a change.

    ``days`` has ``node_id, date, n`` (rows of that day) and ``changed``.  A day is ``affected`` if it changed or
    begins fewer than ``rows`` rows after one that did.  The result also holds the days whose rows the
    windows of affected days look back to.  Each node is judged by its own row numbers.
    """
    node = _w(["node_id"], ["date"])
    last_change = F.max(F.when(F.col("changed"), F.col("end"))).over(node.rowsBetween(Window.unboundedPreceding, -1))
    next_affected = F.min(F.when(F.col("affected"), F.col("start"))).over(node.rowsBetween(1, Window.unboundedFollowing))
    placed = days.withColumn("end", F.sum("n").over(node)).withColumn("start", F.col("end") - F.col("n"))
    reached = F.coalesce(F.col("start") - last_change < rows, F.lit(False))
    marked = placed.withColumn("affected", F.col("changed") | reached).withColumn("ahead", next_affected - F.col("end"))
    return marked.where(F.col("affected") | (F.col("ahead") < rows)).select("node_id", "date", "affected")


def top_k(df: DataFrame, keys, order_cols, k: int, rank_name: str = "rank") -> DataFrame:
    """First ``k`` rows per key in the given order, numbered 1..k.

    ``row_number() <= k`` over a keyed window is planned with a per-partition group limit
    before the shuffle, so only k rows per key and map task cross the network.
    """
    w = Window.partitionBy(*keys).orderBy(*order_cols)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)
