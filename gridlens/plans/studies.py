"""Market studies: negative-price streaks, spread risk, storage value, capture prices, supply and gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.functions.codes import UNKNOWN, source_name
from gridlens.functions.rounding import denoise, rnd, safe_corr
from gridlens.operators import generation as G
from gridlens.operators import prices as P
from gridlens.plans import forecast, intraday, markets
from gridlens.sources import tables

BID_DRIVERS = ("re_share", "net_surplus", "renewable", "shortwave_radiation", "wind", "temperature_2m")
_EPOCH_HOUR = "unix_seconds(timestamp_h) div 3600"


def negative_price_streaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of consecutive hours with a negative price, per node: first and last hour, length and depth."""
    hourly = P.hourly_prices(tables.dayahead_prices(spark, base_dir)).where("price < 0")
    # Hours that follow each other differ from their row number by the same amount.
    order = Window.partitionBy("node_id").orderBy("timestamp_h")
    runs = hourly.withColumn("run", F.expr(_EPOCH_HOUR) - F.row_number().over(order))
    return (
        runs.groupBy("node_id", "run")
        .agg(
            F.min("timestamp_h").alias("streak_start"),
            F.max("timestamp_h").alias("streak_end"),
            F.count("*").alias("hours"),
            F.min("price").alias("min_price"),
            F.avg("price").alias("avg_price"),
        )
        .drop("run")
    )


def zone_spread_var(spark: SparkSession, base_dir: str, confidence: float = 0.95) -> DataFrame:
    """Historical value at risk of a one-MWh position between the base zone and each other zone, both ways."""
    both = F.explode(
        F.array(
            F.struct(F.lit("base_to_zone").alias("direction"), F.col("spread").alias("earning")),
            F.struct(F.lit("zone_to_base").alias("direction"), (-F.col("spread")).alias("earning")),
        )
    )
    earnings = markets.zone_spreads(spark, base_dir).select("zone", both.alias("e")).select("zone", "e.*")
    position = Window.partitionBy("zone", "direction")
    ranked = earnings.select(
        "*",
        (F.row_number().over(position.orderBy("earning")) - 1).alias("at"),
        F.floor(F.lit(1 - confidence) * F.count("*").over(position)).alias("cut"),
    )
    return ranked.groupBy("zone", "direction").agg(
        F.count("*").alias("n_hours"),
        F.max(F.when(F.col("at") == F.col("cut"), F.col("earning"))).alias("var_95"),
        F.avg(F.when(F.col("at") < F.col("cut"), F.col("earning"))).alias("cvar_95"),
    )


def bid_driver_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Correlation of each Turkish node's price with weather, renewable supply and share, and net surplus."""
    rows = forecast.bid_features(spark, base_dir)
    wide = rows.groupBy("node_id").agg(*[safe_corr("label", d).alias(d) for d in BID_DRIVERS])
    pairs = F.array(*[F.struct(F.lit(d).alias("driver"), F.col(d).alias("corr")) for d in BID_DRIVERS])
    return wide.select("node_id", F.inline(pairs))


def daily_renewable_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean euro price and mean renewable share of generation, per node and UTC day."""
    hourly = P.hourly_prices(tables.dayahead_prices(spark, base_dir), euro=True).select("node_id", "timestamp_h", "price")
    joined = G.join_price_generation(hourly, G.generation_mix(tables.generation_readings(spark, base_dir)))
    share = F.try_divide("total_renewable_mw", "total_generation_mw") * 100
    return joined.groupBy("node_id", F.to_date("timestamp_h").alias("date")).agg(
        rnd(F.avg("price"), 2).alias("avg_price"), rnd(F.avg(share), 2).alias("avg_renewable_share_pct")
    )


def lowest_price_hours_supply(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` cheapest hours of each node with the wind and solar output behind them."""
    rows = forecast.aligned_fundamentals(spark, base_dir).dropna(
        subset=["price_eur_mwh", "wind_mwh", "solar_mwh", "consumption_mwh"]
    )
    cheapest = Window.partitionBy("node_id").orderBy("price_eur_mwh", "timestamp")
    ranked = rows.withColumn("rank", F.row_number().over(cheapest)).where(F.col("rank") <= n)
    return ranked.select("node_id", "rank", "timestamp", "price_eur_mwh", "wind_mwh", "solar_mwh")


def clock_time_price_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price lags, rolling means and deviation per node by clock time, so that missing hours don't shift them."""
    hourly = P.hourly_prices(tables.dayahead_prices(spark, base_dir)).withColumn("hour_no", F.expr(_EPOCH_HOUR))
    clock = Window.partitionBy("node_id").orderBy("hour_no")
    return hourly.select(
        "node_id",
        "timestamp_h",
        "price",
        *[F.max("price").over(clock.rangeBetween(-lag, -lag)).alias(f"lag_{lag}") for lag in (24, 48, 168)],
        F.avg("price").over(clock.rangeBetween(-23, 0)).alias("price_ma24h"),
        F.avg("price").over(clock.rangeBetween(-167, 0)).alias("price_ma7d"),
        F.stddev_samp("price").over(clock.rangeBetween(-23, 0)).alias("price_std24h"),
    )


def source_capture_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each generation source earns per node and month, against the node's baseload price."""
    hourly = P.hourly_prices(tables.dayahead_prices(spark, base_dir), euro=True)
    hourly = hourly.select("node_id", "timestamp_h", "price", F.to_date(F.date_trunc("month", "timestamp_h")).alias("month"))
    readings = tables.generation_readings(spark, base_dir).where("quantity_mw is not null")
    output = (
        readings.withColumn("source", source_name(F.coalesce("psr_type", F.lit(UNKNOWN))))
        .groupBy("node_id", "timestamp_utc", "source")
        .agg(F.avg("quantity_mw").alias("mw"))
        .groupBy("node_id", F.date_trunc("hour", "timestamp_utc").alias("timestamp_h"), "source")
        .agg(F.avg("mw").alias("mwh"))
    )
    earned = (
        output.join(hourly, ["node_id", "timestamp_h"])
        .groupBy("node_id", "month", "source")
        .agg(F.sum("mwh").alias("energy_mwh"), F.sum(F.col("mwh") * F.col("price")).alias("revenue_eur"))
    )
    base = hourly.groupBy("node_id", "month").agg(denoise(F.avg("price")).alias("base_price"))
    capture = F.try_divide("revenue_eur", "energy_mwh")
    return earned.join(base, ["node_id", "month"]).select(
        "node_id", "month", "source", "energy_mwh", "revenue_eur", capture.alias("capture_price"), "base_price",
        (F.try_divide(capture, F.col("base_price")) * 100).alias("capture_rate_pct"),
    )


def storage_cycle_value(spark: SparkSession, base_dir: str, commission: float = 0.5) -> DataFrame:
    """Best daily profit of buying one MWh and selling it later the same day, beside buying at 11:00 and selling at 17:00."""
    hourly = P.hourly_prices(tables.dayahead_prices(spark, base_dir), euro=True)
    rows = hourly.select("node_id", F.to_date("timestamp_h").alias("date"), F.hour("timestamp_h").alias("hour"), "price")
    earlier = Window.partitionBy("node_id", "date").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("buy", F.min(F.struct("price", "hour")).over(earlier))
    net = denoise(F.col("price") - F.col("buy.price") - 2 * commission)
    at = lambda hour: F.max(F.when(F.col("hour") == hour, F.col("price")))
    days = rows.groupBy("node_id", "date").agg(
        F.max(F.when(net > 0, F.struct(net.alias("net"), F.col("buy.hour").alias("buy_hour"), F.col("hour").alias("sell_hour")))).alias("best"),
        denoise(at(17) - at(11) - 2 * commission).alias("rule_pnl"),
    )
    return days.select(
        "node_id", "date", "best.buy_hour", "best.sell_hour", F.coalesce("best.net", F.lit(0.0)).alias("net_pnl"), "rule_pnl"
    )


def price_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Times between a node's first and last day-ahead price that no price covers."""
    minutes = F.when(F.col("resolution") == "PT60M", 60).otherwise(15)
    # Repeated and revised rows of an interval become one before the node's rows come together.
    covered = (
        tables.dayahead_prices(spark, base_dir)
        .where("price is not null")
        .groupBy("node_id", "timestamp_utc")
        .agg(F.max(minutes).alias("minutes"))
        .withColumn("covered_to", F.timestamp_add("MINUTE", F.col("minutes"), F.col("timestamp_utc")))
    )
    before = Window.partitionBy("node_id").orderBy("timestamp_utc").rowsBetween(Window.unboundedPreceding, -1)
    gaps = covered.select("node_id", F.max("covered_to").over(before).alias("gap_start"), F.col("timestamp_utc").alias("gap_end"))
    length = (F.unix_micros("gap_end") - F.unix_micros("gap_start")) / 60e6
    return gaps.where("gap_end > gap_start").select("*", length.alias("missing_minutes"))


def price_revision_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often landed prices come late or are revised, and by how much in euro, per zone and UTC month.

    Compares the first and the last landed price of each node and interval.  Both come from one aggregate, so a
    price that was changed and changed back is no revision and repeated rows count once.
    """
    prices = tables.dayahead_prices(spark, base_dir).where("price is not null")
    landing = F.struct("landed_at", "batch_id", "price", "currency", "zone")
    ends = prices.groupBy("node_id", "timestamp_utc").agg(F.min(landing).alias("first"), F.max(landing).alias("last"))
    euro = {end: P.to_euro(F.col(f"{end}.price"), F.col(f"{end}.currency")) for end in ("first", "last")}
    revised = F.col("first.price") != F.col("last.price")
    hours = (F.unix_micros("last.landed_at") - F.unix_micros("first.landed_at")) / 3.6e9
    rows = ends.select(
        F.col("first.zone").alias("zone"),
        F.trunc(F.to_date("timestamp_utc"), "month").alias("month"),
        (F.col("first.landed_at") > F.col("timestamp_utc")).alias("late"),
        revised.alias("revised"),
        F.when(revised, F.abs(euro["last"] - euro["first"])).alias("revision"),
        F.when(revised, hours).alias("hours"),
    )
    return rows.groupBy("zone", "month").agg(
        F.count("*").alias("intervals"),
        F.count_if("late").alias("late_intervals"),
        F.count_if("revised").alias("revised_intervals"),
        F.avg("revision").alias("avg_abs_revision"),
        F.max("revision").alias("max_abs_revision"),
        F.avg("hours").alias("avg_hours_to_last"),
    )


PRICE_REVISION_REPORT_SQL = """
WITH r AS (SELECT *, CASE WHEN currency = 'TRY' THEN price / 35.0 ELSE price END AS euro,
                  row_number() OVER (PARTITION BY node_id, timestamp_utc ORDER BY landed_at, batch_id, price) AS up,
                  row_number() OVER (PARTITION BY node_id, timestamp_utc ORDER BY landed_at DESC, batch_id DESC, price DESC) AS down
           FROM dayahead_prices WHERE price IS NOT NULL),
e AS (SELECT f.zone, CAST(date_trunc('month', timezone('UTC', f.timestamp_utc)) AS DATE) AS month,
             f.landed_at > f.timestamp_utc AS late, f.price <> l.price AS revised, abs(l.euro - f.euro) AS revision,
             (epoch_us(l.landed_at) - epoch_us(f.landed_at)) / 3.6e9 AS hours
      FROM r f JOIN r l USING (node_id, timestamp_utc) WHERE f.up = 1 AND l.down = 1)
SELECT zone, month, count(*) AS intervals, count(*) FILTER (WHERE late) AS late_intervals,
       count(*) FILTER (WHERE revised) AS revised_intervals, avg(revision) FILTER (WHERE revised) AS avg_abs_revision,
       max(revision) FILTER (WHERE revised) AS max_abs_revision, avg(hours) FILTER (WHERE revised) AS avg_hours_to_last
FROM e GROUP BY ALL"""


def market_choice_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue of a producer who sells each hour's MWh day-ahead or intraday by the mean of past spreads.

    The choice for a local date knows spreads of the same hour of day up to two dates before: intraday if
    their mean is above zero, else day-ahead.  One row per node and local month, beside the revenue of either
    market alone and of the better price in every hour.
    """
    spreads = intraday.intraday_spread(spark, base_dir).withColumn("day", F.date_diff(F.to_date("delivery_time"), F.lit("1970-01-01")))
    known = Window.partitionBy("node_id", "hour").orderBy("day").rangeBetween(Window.unboundedPreceding, -2)
    chosen = F.coalesce(denoise(F.avg("spread").over(known)) > 0, F.lit(False))
    sold = spreads.withColumn("late", chosen)
    return sold.groupBy("node_id", F.trunc(F.to_date("delivery_time"), "month").alias("month")).agg(
        F.count("*").alias("hours"),
        F.count_if("late").alias("intraday_hours"),
        F.sum(F.when(F.col("late"), F.col("intraday")).otherwise(F.col("day_ahead"))).alias("chosen_revenue"),
        F.sum("day_ahead").alias("day_ahead_revenue"),
        F.sum("intraday").alias("intraday_revenue"),
        F.sum(F.greatest("day_ahead", "intraday")).alias("best_revenue"),
    )


MARKET_CHOICE_BACKTEST_SQL = "WITH " + intraday.SPREAD_CTE + """,
c AS (SELECT a.node_id, a.dt, a.day_ahead, a.intraday,
             coalesce((SELECT round(avg(b.spread), 9) > 0 FROM sp b WHERE b.node_id = a.node_id AND hour(b.dt) = hour(a.dt)
                       AND CAST(b.dt AS DATE) <= CAST(a.dt AS DATE) - 2), false) AS late
      FROM sp a)
SELECT node_id, CAST(date_trunc('month', dt) AS DATE) AS month, count(*) AS hours, count(*) FILTER (WHERE late) AS intraday_hours,
       sum(CASE WHEN late THEN intraday ELSE day_ahead END) AS chosen_revenue, sum(day_ahead) AS day_ahead_revenue,
       sum(intraday) AS intraday_revenue, sum(greatest(day_ahead, intraday)) AS best_revenue
FROM c GROUP BY 1, 2"""
