"""Normalisers for the Turkish real-time and intraday feeds.

These feeds arrive as text with local (+03:00) wall clocks.  Times are kept as local wall
clocks (``timestamp_ntz``) because every Turkish report is stated in local hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.functions.rounding import pct

# A decimal number written with a '.' point (no thousands separators, no exponent).
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def local_wall_clock_text(text: Column) -> Column:
    """'yyyy-MM-ddTHH:mm:ss+03:00' as a local wall clock; the offset is dropped."""
    return F.substring(text, 1, 19).try_cast("timestamp_ntz")


def decimal_text(text: Column) -> Column:
    """Trimmed text read as a '.'-decimal number; anything else ('-', '', '1,5') is null."""
    t = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def normalize_consumption(raw: DataFrame) -> DataFrame:
    """One consumption value per node and local hour; the smallest if rows differ."""
    r = raw.select(
        "node_id",
        local_wall_clock_text(F.col("datetime")).alias("datetime"),
        decimal_text(F.col("consumption_mwh")).alias("consumption_mwh"),
    ).where(F.col("datetime").isNotNull() & F.col("consumption_mwh").isNotNull())
    out = r.groupBy("node_id", "datetime").agg(F.min("consumption_mwh").alias("consumption_mwh"))
    return out.select("node_id", "datetime", F.hour("datetime").cast("int").alias("hour"), "consumption_mwh")


GENERATION_PARTS = ("total", "wind", "sun", "river", "geothermal")


def normalize_generation(raw: DataFrame) -> DataFrame:
    """One real-time generation row per node and local hour (smallest total wins, nulls
    last), with ``renewable = wind + sun + river + geothermal`` and its share of total."""
    r = raw.select("node_id", local_wall_clock_text(F.col("date")).alias("datetime"), *GENERATION_PARTS)
    r = r.where(F.col("datetime").isNotNull())
    # min over a struct led by (total is null, total) picks the smallest total, nulls last.
    order = F.struct(F.col("total").isNull().alias("_nl"), *[F.col(c) for c in GENERATION_PARTS])
    kept = r.groupBy("node_id", "datetime").agg(F.min(order).alias("w"))
    kept = kept.select("node_id", "datetime", *[F.col(f"w.{c}").alias(c) for c in GENERATION_PARTS])
    renewable = F.col("wind") + F.col("sun") + F.col("river") + F.col("geothermal")
    kept = kept.withColumn("renewable", renewable)
    share = F.when(F.col("total") != 0, pct(F.col("renewable"), F.col("total")))
    return kept.withColumn("re_share", share)


def contract_delivery_times(trades: DataFrame) -> DataFrame:
    """Decode hourly contract names ``PHyyMMddHH`` into local delivery time and hour.

    Characters 3-4 are the year (20yy), 5-6 month, 7-8 day, 9-10 hour; the prefix is not
    checked.  Short names, non-digit parts, impossible dates or hours and null prices are
    dropped; repeated rows are kept.
    """
    name = F.col("contract_name")
    digits = F.substring(name, 3, 8)
    text = F.concat(
        F.lit("20"), F.substring(name, 3, 2), F.lit("-"), F.substring(name, 5, 2), F.lit("-"),
        F.substring(name, 7, 2), F.lit(" "), F.substring(name, 9, 2), F.lit(":00:00"),
    )
    ok = (F.length(name) >= 10) & digits.rlike("^[0-9]{8}$")
    hh = F.substring(name, 9, 2).try_cast("int")
    t = F.when(ok & (hh < 24), F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")).cast("timestamp_ntz"))
    out = trades.select("node_id", "contract_name", t.alias("delivery_time"), "weighted_avg_price")
    out = out.where(F.col("delivery_time").isNotNull() & F.col("weighted_avg_price").isNotNull())
    return out.select(
        "node_id", "contract_name", "delivery_time", F.hour("delivery_time").cast("int").alias("hour"),
        "weighted_avg_price",
    )


def normalize_market_feed(df: DataFrame, mapping: dict[str, str], time_col: str = "datetime",
                          value_cols: list[str] = (), drop_null: list[str] = ()) -> DataFrame:
    """Rename a raw market table by name (``mapping`` old -> new), read ``time_col`` as a
    local wall clock (its offset dropped), coerce ``value_cols`` from text to numbers and
    drop rows with a null in ``drop_null`` or an unparsable time."""
    out = df.select(*[F.col(old).alias(new) for old, new in mapping.items()])
    if dict(out.dtypes).get(time_col) == "string":
        out = out.withColumn(time_col, local_wall_clock_text(F.col(time_col)))
    for c in value_cols:
        if dict(out.dtypes).get(c) == "string":
            out = out.withColumn(c, decimal_text(F.col(c)))
    return out.dropna(subset=[time_col, *drop_null])
