"""Settling landed day-ahead prices into clean series.

Landed price rows are dirty: exact repeats, null prices, and revisions of the same node
and interval published in later batches that land later, in any file order.  The stored
history keeps the *first landed* value of each (node, interval); an upsert keeps the
*latest*.  Both are expressed as one keyed aggregate (``min``/``max`` of a struct whose
leading fields are the tie-break order), which Spark evaluates partially on the map side
before the shuffle on the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.functions.rounding import denoise, rnd

KEY = ("node_id", "timestamp_utc")
# Fixed lira to euro rate used by the Turkish price feed.
TRY_PER_EUR = 35.0


def _settle(raw: DataFrame, pick, carry: list[str]) -> DataFrame:
    kept = raw.where(F.col("price").isNotNull())
    order = ["landed_at", "batch_id", "price"]
    rest = [c for c in carry if c not in order]
    winner = pick(F.struct(*order, *rest)).alias("w")
    # Partial aggregation collapses repeated landings of a key inside each map task, so
    # even a group of copies holding a large share of all rows crosses the shuffle once
    # per task.
    out = kept.groupBy(*KEY).agg(winner)
    return out.select(*KEY, *[F.col(f"w.{c}").alias(c) for c in order + rest])


def settle_first_landed(raw: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """One price per (node_id, timestamp_utc): earliest landed_at, then lowest batch_id,
    then lowest price.  Null prices never win; exact repeats collapse."""
    carry = carry if carry is not None else ["zone", "currency", "unit", "resolution"]
    carry = [c for c in carry if c in raw.columns]
    out = _settle(raw, F.min, carry)
    cols = ["node_id", "zone", "timestamp_utc", "price", "currency", "unit", "resolution", "batch_id", "landed_at"]
    return out.select(*[c for c in cols if c in out.columns])


def settle_latest(raw: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """One price per (node_id, timestamp_utc): the latest landed_at, then highest batch_id,
    then highest price.  A null price never deletes a value."""
    carry = carry if carry is not None else ["zone", "currency"]
    carry = [c for c in carry if c in raw.columns]
    out = _settle(raw, F.max, carry)
    cols = ["node_id", "zone", "timestamp_utc", "price", "currency", "batch_id", "landed_at"]
    return out.select(*[c for c in cols if c in out.columns])


def to_euro(price: Column | str, currency: Column | str, fx: float = TRY_PER_EUR) -> Column:
    """Euro price: lira (``TRY``) divided by the fixed rate, euro unchanged."""
    p = F.col(price) if isinstance(price, str) else price
    c = F.col(currency) if isinstance(currency, str) else currency
    return F.when(c == "TRY", p / F.lit(fx)).otherwise(p)


def euro_price_table(raw: DataFrame, fx: float = TRY_PER_EUR) -> DataFrame:
    """First-landed prices of every zone in euro, 2 dp, keeping the landed currency."""
    clean = settle_first_landed(raw, ["zone", "currency", "resolution"])
    return clean.select(
        "node_id",
        "zone",
        "timestamp_utc",
        rnd(to_euro("price", "currency", fx), 2).alias("price_eur_mwh"),
        F.col("currency").alias("source_currency"),
        "resolution",
    )


def hourly_prices(raw: DataFrame, euro: bool = False, fx: float = TRY_PER_EUR) -> DataFrame:
    """Hourly mean of each node's first-landed prices.

    Returns ``node_id, zone, timestamp_h, price, intervals``: the unrounded mean of the
    kept quarter-hour or hourly prices in each UTC hour and how many were averaged.  With
    ``euro=True`` lira prices are converted row by row before averaging.

    Two keyed aggregates, each pre-aggregated on the map side: the settle on (node_id,
    interval) and the mean on (node_id, hour).  Neither key is the node alone, so a node
    with a large share of the rows is spread over its intervals and hours.
    """
    clean = _settle(raw, F.min, ["zone", "currency"])
    value = to_euro("price", "currency", fx) if euro else F.col("price")
    out = clean.groupBy("node_id", F.date_trunc("hour", "timestamp_utc").alias("timestamp_h")).agg(
        F.first("zone").alias("zone"),
        denoise(F.avg(value)).alias("price"),
        F.count(F.lit(1)).alias("intervals"),
    )
    return out.select("node_id", "zone", "timestamp_h", "price", "intervals")


def zone_hourly_prices(raw: DataFrame, zones: list[str] | None = None) -> DataFrame:
    """Hourly mean per zone of all first-landed prices of its nodes (every node and interval
    in the UTC hour weighs as one row)."""
    src = raw.where(F.col("zone").isin(*zones)) if zones else raw
    clean = settle_first_landed(src, ["zone"])
    return clean.groupBy("zone", F.date_trunc("hour", "timestamp_utc").alias("timestamp_h")).agg(
        denoise(F.avg("price")).alias("price")
    )
