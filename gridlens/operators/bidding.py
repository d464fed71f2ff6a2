"""Day-ahead bid recommendations from a price forecast and the same-hour price history.

History tables hold ``node_id, datetime`` (local wall clock) and ``price``.  Every statistic
is per node and local hour of day, a group of at most one value per day of history, and
each bid is compared with its hour's history through an equi-join on (node, hour).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.rounding import rnd


def latest_same_hour(history: DataFrame, nth: int = 7) -> DataFrame:
    """Per node and local hour 0..23: the latest price at that hour (``lag_24h``) and the
    ``nth`` latest (``lag_168h``).  Hours without history fall back to the node's overall
    mean; a missing ``nth`` value falls back to ``lag_24h``."""
    h = history.select("node_id", F.hour("datetime").alias("hour"), "datetime", "price")
    newest = Window.partitionBy("node_id", "hour").orderBy(F.col("datetime").desc())
    hours = h.withColumn("rn", F.row_number().over(newest)).groupBy("node_id", "hour").agg(
        F.max(F.when(F.col("rn") == 1, F.col("price"))).alias("latest"),
        F.max(F.when(F.col("rn") == nth, F.col("price"))).alias("nth"),
        F.sum("price").alias("total"),
        F.count("price").alias("n"),
    )
    # The node's mean comes from its hours, so the history is read once.
    pick = F.when(F.col("hour").isNotNull(), F.struct("hour", F.struct("latest", "nth")))
    nodes = hours.groupBy("node_id").agg(
        F.try_divide(F.sum("total"), F.sum("n")).alias("mean"), F.map_from_entries(F.collect_list(pick)).alias("picks")
    )
    grid = nodes.select("node_id", "mean", "picks", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    found = F.try_element_at("picks", "hour")
    lag24 = F.coalesce(found["latest"], F.col("mean"))
    return grid.select(
        "node_id",
        F.col("hour").cast("int").alias("hour"),
        lag24.alias("lag_24h"),
        F.coalesce(found["nth"], lag24).alias("lag_168h"),
    )


def hour_statistics(history: DataFrame, q: float = 0.25) -> DataFrame:
    """Per node and local hour: sample deviation, exact ``q`` quantile and latest price."""
    h = history.select("node_id", F.hour("datetime").cast("int").alias("hour"), "datetime", "price")
    return h.groupBy("node_id", "hour").agg(
        F.stddev_samp("price").alias("sd"),
        F.percentile("price", q).alias("qv"),
        F.max_by("price", "datetime").alias("latest"),
    )


def recommend_bids(forecasts: DataFrame, history: DataFrame, band: float = 0.5, factor: float = 0.85,
                   q: float = 0.25, stats: DataFrame | None = None) -> DataFrame:
    """Band, bid, acceptance and risk for each (node_id, hour, forecast f).

    ``lower = max(0, f - band * sd)``, ``upper = f + band * sd``; ``bid = min(factor * f,
    q-quantile of the hour's history)``; acceptance is the share of the hour's history at or
    above the unrounded bid, and risk is LOW from 85%, MED from 75%, else HIGH, judged
    before rounding.  Bounds, bid and forecast are rounded to 0 dp, acceptance to 1 dp.
    ``stats`` may pass precomputed :func:`hour_statistics` of the same history.
    """
    hist = history.select("node_id", F.hour("datetime").cast("int").alias("hour"), "price")
    if stats is None:
        stats = hour_statistics(history, q)
    stats = stats.select("node_id", "hour", "sd", "qv")
    f = F.col("f")
    bids = forecasts.join(stats, ["node_id", "hour"]).select(
        "node_id",
        "hour",
        "f",
        F.greatest(F.lit(0.0), f - band * F.col("sd")).alias("lower"),
        (f + band * F.col("sd")).alias("upper"),
        F.least(f * factor, F.col("qv")).alias("bid"),
    )
    acc = hist.join(bids.select("node_id", "hour", "bid"), ["node_id", "hour"]).groupBy("node_id", "hour").agg(
        (F.avg((F.col("price") >= F.col("bid")).cast("double")) * 100.0).alias("acc")
    )
    return _rounded_report(bids.join(acc, ["node_id", "hour"]), ["node_id", "hour"])


def prices_before(deliveries: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``past`` to each (node_id, date, hour): the prices at that hour of earlier days, newest first.

    The history is gathered once per node and hour, one value for each of its days, so its size does not
    grow with the number of delivery days.  Hours without earlier prices are left out.
    """
    price = F.struct("datetime", "price")
    hours = history.groupBy("node_id", F.hour("datetime").cast("int").alias("hour")).agg(
        F.sort_array(F.collect_list(price), asc=False).alias("_all")
    )
    before = F.filter("_all", lambda p: p["datetime"] < F.col("date").cast("timestamp_ntz"))
    found = deliveries.join(hours, ["node_id", "hour"]).withColumn("past", F.transform(before, lambda p: p["price"]))
    return found.where(F.size("past") > 0).drop("_all")


def _computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where ``value`` is computed once however often it occurs there, also inside lambdas."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def quantile_of(values: Column, q: float) -> Column:
    """The ``q`` quantile of an array without nulls, interpolated between its neighbours."""
    place = F.lit(q) * (F.size(values) - 1)

    def interpolated(ordered: Column) -> Column:
        low, high = F.get(ordered, F.floor(place).cast("int")), F.get(ordered, F.ceil(place).cast("int"))
        return low + (high - low) * (place - F.floor(place))

    return _computed_once(F.sort_array(values), interpolated)


def deviation_of(values: Column) -> Column:
    """Sample deviation of an array without nulls; null for a single value."""
    n = F.size(values)
    mean = F.aggregate(values, F.lit(0.0), lambda a, x: a + x) / n
    squares = _computed_once(mean, lambda m: F.aggregate(values, F.lit(0.0), lambda a, x: a + (x - m) * (x - m)))
    return F.sqrt(F.try_divide(squares, n - 1))


def recommend_from_past(forecasts: DataFrame, band: float = 0.5, factor: float = 0.85, q: float = 0.25) -> DataFrame:
    """The report of :func:`recommend_bids` for rows that carry their own history in ``past``.

    ``forecasts`` has ``node_id, date, hour, f, past``; ``safe_bid`` is the quantile before rounding.
    """
    f = F.col("f")
    bids = forecasts.withColumn("sd", deviation_of(F.col("past"))).withColumn("safe_bid", quantile_of(F.col("past"), q))
    bids = bids.withColumn("bid", F.least(f * factor, "safe_bid"))
    accepted = F.size(F.filter("past", lambda price: price >= F.col("bid")))
    report = bids.select(
        "node_id", "date", "hour", "f", "safe_bid", "bid",
        F.greatest(F.lit(0.0), f - band * F.col("sd")).alias("lower"),
        (f + band * F.col("sd")).alias("upper"),
        (accepted / F.size("past") * 100.0).alias("acc"),
    )
    return _rounded_report(report, ["node_id", "date", "hour"], ["safe_bid"])


def _rounded_report(bids: DataFrame, keys: list[str], unrounded: list[str] = ()) -> DataFrame:
    a = F.col("acc")
    return bids.select(
        *keys,
        rnd("f", 0).alias("ptf_forecast"),
        rnd("lower", 0).alias("lower_bound"),
        rnd("upper", 0).alias("upper_bound"),
        *unrounded,
        rnd("bid", 0).alias("recommended_bid"),
        rnd("acc", 1).alias("acceptance_pct"),
        F.when(a >= 85, "LOW").when(a >= 75, "MED").otherwise("HIGH").alias("risk"),
    )


def bid_risk_summary(report: DataFrame) -> DataFrame:
    """Per node: delivery hours in each risk class and the ascending list of LOW hours."""
    r = F.col("risk")
    return report.groupBy("node_id").agg(
        F.count_if(r == "LOW").cast("bigint").alias("low_hours"),
        F.count_if(r == "MED").cast("bigint").alias("med_hours"),
        F.count_if(r == "HIGH").cast("bigint").alias("high_hours"),
        F.sort_array(F.collect_list(F.when(r == "LOW", F.col("hour")))).cast("array<int>").alias("low_hour_list"),
    )
