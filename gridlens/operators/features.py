"""Row-level feature columns shared by the jobs: price flags, hour buckets, spark spread,
supply balance, time slices and the run stamp."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.functions.rounding import rnd


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def price_flags(df: DataFrame, price: str = "price", spike: float = 200.0) -> DataFrame:
    """``negative_price`` (strictly below zero; zero is not negative) and ``price_spike``
    (above ``spike``)."""
    p = F.col(price)
    return df.withColumn("negative_price", p < 0).withColumn("price_spike", p > spike)


def spark_spread(df: DataFrame, price: str = "price_eur_mwh", gas: float | Column = 35.0,
                 efficiency: float = 0.5) -> DataFrame:
    """Gas-plant margin ``price - gas / efficiency`` (2 dp), the gas price used, and a flag
    for a positive rounded spread.  ``gas`` may be a column."""
    g = gas if isinstance(gas, Column) else F.lit(float(gas))
    spread = rnd(F.col(price) - g / F.lit(efficiency), 2)
    return (
        df.withColumn("gas_price_eur_mwh_mock", g)
        .withColumn("spark_spread_eur_mwh", spread)
        .withColumn("spark_spread_positive", F.col("spark_spread_eur_mwh") > 0)
    )


def supply_balance(df: DataFrame, renewable_cols: list[str], consumption: str = "consumption",
                   total: str | None = None) -> DataFrame:
    """``renewable`` as the sum of ``renewable_cols`` (null if any is null), ``net_surplus =
    renewable - consumption`` and, with ``total``, ``re_share = renewable / total * 100``
    (null for a zero or missing total)."""
    ren = None
    for c in renewable_cols:
        ren = F.col(c) if ren is None else ren + F.col(c)
    out = df.withColumn("renewable", ren).withColumn("net_surplus", F.col("renewable") - F.col(consumption))
    if total:
        out = out.withColumn("re_share", F.when(F.col(total) != 0, F.try_divide(F.col("renewable"), F.col(total)) * 100.0))
    return out


def time_slice(df: DataFrame, ts: str, start, end=None) -> DataFrame:
    """Rows with ``start <= ts < end`` (``end`` open when omitted).  Literal bounds reach the
    Parquet scan as pushed filters and prune date partitions."""
    cond = F.col(ts) >= F.lit(start)
    if end is not None:
        cond = cond & (F.col(ts) < F.lit(end))
    return df.where(cond)


def stamp_run(df: DataFrame, as_of: str, tz: str = "Europe/Berlin", name: str = "last_updated") -> DataFrame:
    """The run instant ``as_of`` on the ``tz`` clock as ``yyyy-MM-dd HH:mm``; an explicit
    instant keeps reruns reproducible."""
    local = F.from_utc_timestamp(F.to_timestamp(F.lit(as_of)), tz)
    return df.withColumn(name, F.date_format(local, "yyyy-MM-dd HH:mm"))
