"""Jobs over the landed day-ahead price table: settling, hourly series and profiles.

Each job takes ``(spark, base_dir)`` and returns a DataFrame; the ``*_SQL`` constant beside
it is a DuckDB statement over the landed tables that states the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.functions.calendar import local_wall_clock
from gridlens.functions.rounding import rnd
from gridlens.operators import prices as P
from gridlens.operators import profiles as PR
from gridlens.operators import timeseries as TS
from gridlens.plans import sql as S
from gridlens.sources import tables
from gridlens.sources.sinks import write_partitioned

TR_OFFSET_HOURS = 3


def clean_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.settle_first_landed(tables.dayahead_prices(spark, base_dir))


def node_hourly(spark: SparkSession, base_dir: str, euro: bool = False) -> DataFrame:
    return P.hourly_prices(tables.dayahead_prices(spark, base_dir), euro=euro)


def tr_local_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Turkish-zone first-landed prices in lira on the local wall clock (UTC + 3)."""
    raw = tables.dayahead_prices(spark, base_dir).where(F.col("zone") == "TR")
    clean = P.settle_first_landed(raw, ["zone"])
    return clean.select("node_id", "zone", local_wall_clock("timestamp_utc", TR_OFFSET_HOURS).alias("datetime"), "price")


# ---------------------------------------------------------------------------------------
def first_landed_prices(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """The settled price history: one row per node and interval, first landed value wins.

    With ``output`` the table is written as Parquet partitioned by UTC date, replacing the
    dates it covers, so a rerun on the same input gives the same table.
    """
    out = clean_prices(spark, base_dir).drop("unit")
    if output:
        write_partitioned(out.withColumn("date", F.to_date("timestamp_utc")), output, ["date"])
    return out


FIRST_LANDED_PRICES_SQL = "WITH " + S.CLEAN_PRICES + """
SELECT node_id, zone, timestamp_utc, price, currency, resolution, batch_id, landed_at FROM clean"""


def resample_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly mean of each node's first-landed prices and the number of intervals averaged."""
    return node_hourly(spark, base_dir).select("node_id", "timestamp_h", "price", "intervals")


RESAMPLE_HOURLY_SQL = "WITH " + S.HOURLY_PRICES + f"""
SELECT node_id, {S.instant('th')} AS timestamp_h, price, intervals FROM hourly"""


def euro_price_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """All zones in euro (lira / 35, 2 dp), one row per node and interval."""
    return P.euro_price_table(tables.dayahead_prices(spark, base_dir))


EURO_PRICE_TABLE_SQL = "WITH " + S.CLEAN_PRICES + f"""
SELECT node_id, zone, timestamp_utc,
       {S.rnd("CASE WHEN currency = 'TRY' THEN price / 35.0 ELSE price END", 2)} AS price_eur_mwh,
       currency AS source_currency, resolution
FROM clean"""


def daily_summary(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Per node and UTC day: level, extremes, deviation, negative hours, peak/off-peak means,
    spark spread against gas at 35 with 50% efficiency, and the price regime."""
    out = PR.daily_summary(node_hourly(spark, base_dir, euro=True))
    if output:
        write_partitioned(out, output, ["date"])
    return out


DAILY_SUMMARY_SQL = "WITH " + S.HOURLY_EURO_PRICES + f""",
h AS (SELECT node_id, CAST(th AS DATE) AS date, price,
             (hour(th) BETWEEN 8 AND 20) AND isodow(th) <= 5 AS peak FROM hourly),
d AS (SELECT node_id, date, avg(price) AS a, max(price) AS mx, min(price) AS mn,
             stddev_samp(price) AS sd, count(*) FILTER (WHERE price < 0) AS neg,
             avg(price) FILTER (WHERE peak) AS pk, avg(price) FILTER (WHERE NOT peak) AS op
      FROM h GROUP BY 1, 2)
SELECT node_id, date, {S.rnd('a', 2)} AS avg_price, {S.rnd('mx', 2)} AS max_price,
       {S.rnd('mn', 2)} AS min_price, {S.rnd('sd', 2)} AS std_price, neg AS negative_hours,
       {S.rnd('pk', 2)} AS peak_avg_price, {S.rnd('op', 2)} AS offpeak_avg_price,
       {S.rnd('a - 70.0', 2)} AS avg_spark_spread,
       CASE WHEN a > -999 AND a <= 0 THEN 'Negative'
            WHEN a > 0 AND a <= 50 THEN 'Low (<50)'
            WHEN a > 50 AND a <= 100 THEN 'Medium (50-100)'
            WHEN a > 100 AND a <= 200 THEN 'High (100-200)'
            WHEN a > 200 AND a <= 9999 THEN 'Extreme (>200)' END AS price_regime
FROM d"""


def series_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per node: size, time range, extremes, mean and negative/zero-price counts."""
    return PR.series_overview(node_hourly(spark, base_dir))


SERIES_OVERVIEW_SQL = "WITH " + S.HOURLY_PRICES + f""",
o AS (SELECT node_id, count(*) AS hours, min(th) AS f, max(th) AS l, min(price) AS mn,
             max(price) AS mx, avg(price) AS a, count(*) FILTER (WHERE price < 0) AS neg,
             count(*) FILTER (WHERE price = 0) AS zero FROM hourly GROUP BY 1)
SELECT node_id, hours, {S.instant('f')} AS first_hour, {S.instant('l')} AS last_hour,
       {S.rnd('mn', 2)} AS min_price, {S.rnd('mx', 2)} AS max_price, {S.rnd('a', 2)} AS avg_price,
       neg AS negative_hours, {S.rnd(S.pct('neg', 'hours'), 1)} AS negative_rate_pct,
       zero AS zero_price_hours
FROM o"""


def zone_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Descriptive statistics of each node's hourly prices, 1 dp."""
    return PR.zone_statistics(node_hourly(spark, base_dir))


ZONE_STATISTICS_SQL = "WITH " + S.HOURLY_PRICES + f""",
o AS (SELECT node_id, count(*) AS n, avg(price) AS m, stddev_samp(price) AS sd, min(price) AS mn,
             quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.5) AS q2,
             quantile_cont(price, 0.75) AS q3, max(price) AS mx,
             count(*) FILTER (WHERE price < 0) AS neg FROM hourly GROUP BY 1)
SELECT node_id, n AS count, {S.rnd('m', 1)} AS mean, {S.rnd('sd', 1)} AS std, {S.rnd('mn', 1)} AS min,
       {S.rnd('q1', 1)} AS q25, {S.rnd('q2', 1)} AS median, {S.rnd('q3', 1)} AS q75,
       {S.rnd('mx', 1)} AS max, neg AS negative_hours, {S.rnd(S.pct('neg', 'n'), 1)} AS negative_pct
FROM o"""


def monthly_negative_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per node and month number: negative-price hours, mean and minimum price."""
    return PR.monthly_negative_prices(node_hourly(spark, base_dir))


MONTHLY_NEGATIVE_PRICES_SQL = "WITH " + S.HOURLY_PRICES + f""",
o AS (SELECT node_id, month(th) AS month, count(*) AS hours,
             count(*) FILTER (WHERE price < 0) AS neg, avg(price) AS a, min(price) AS mn
      FROM hourly GROUP BY 1, 2)
SELECT node_id, CAST(month AS INTEGER) AS month, strftime(make_date(2000, month, 1), '%b') AS month_name,
       hours, neg AS negative_hours, {S.rnd('a', 2)} AS avg_price, {S.rnd('mn', 2)} AS min_price,
       {S.rnd(S.pct('neg', 'hours'), 1)} AS negative_rate_pct
FROM o"""


def hourly_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean price and negative rate per node and UTC hour of day."""
    return PR.hourly_profile(node_hourly(spark, base_dir))


HOURLY_PROFILE_SQL = "WITH " + S.HOURLY_PRICES + f""",
o AS (SELECT node_id, hour(th) AS hour, avg(price) AS a, count(*) AS n,
             count(*) FILTER (WHERE price < 0) AS neg FROM hourly GROUP BY 1, 2)
SELECT node_id, CAST(hour AS INTEGER) AS hour, {S.rnd('a', 1)} AS avg_price,
       {S.rnd(S.pct('neg', 'n'), 1)} AS negative_rate_pct
FROM o"""


def monthly_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unrounded mean hourly price per node and month number."""
    return PR.monthly_profile(node_hourly(spark, base_dir))


MONTHLY_PROFILE_SQL = "WITH " + S.HOURLY_PRICES + """
SELECT node_id, CAST(month(th) AS INTEGER) AS month, avg(price) AS avg_price FROM hourly GROUP BY 1, 2"""


def month_hour_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean price by month (rows) and UTC hour of day (columns h00..h23)."""
    return PR.month_hour_matrix(node_hourly(spark, base_dir))


MONTH_HOUR_MATRIX_SQL = "WITH " + S.HOURLY_PRICES + """
SELECT node_id, CAST(month(th) AS INTEGER) AS month, """ + ", ".join(
    f"avg(price) FILTER (WHERE hour(th) = {i}) AS h{i:02d}" for i in range(24)
) + """
FROM hourly GROUP BY 1, 2"""


def seasonal_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Turkish-zone mean price by local hour of day and season."""
    return PR.seasonal_profile(tr_local_prices(spark, base_dir))


SEASONAL_PROFILE_SQL = "WITH " + S.TR_LOCAL_PRICES + """
SELECT node_id, CAST(hour(dt) AS INTEGER) AS hour,
       avg(price) FILTER (WHERE month(dt) IN (12, 1, 2)) AS winter,
       avg(price) FILTER (WHERE month(dt) IN (3, 4, 5)) AS spring,
       avg(price) FILTER (WHERE month(dt) IN (6, 7, 8)) AS summer,
       avg(price) FILTER (WHERE month(dt) IN (9, 10, 11)) AS autumn
FROM tr GROUP BY 1, 2"""


def hourly_bid_guide(spark: SparkSession, base_dir: str) -> DataFrame:
    """Turkish-zone price statistics per node and local hour; q25 is the safe bid."""
    return PR.hourly_bid_guide(tr_local_prices(spark, base_dir))


HOURLY_BID_GUIDE_SQL = "WITH " + S.TR_LOCAL_PRICES + f""",
o AS (SELECT node_id, hour(dt) AS hour, avg(price) AS a, stddev_samp(price) AS sd,
             quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.75) AS q3,
             min(price) AS mn, max(price) AS mx FROM tr GROUP BY 1, 2)
SELECT node_id, CAST(hour AS INTEGER) AS hour, {S.rnd('a', 0)} AS avg_price, {S.rnd('sd', 0)} AS std_price,
       {S.rnd('q1', 0)} AS q25, {S.rnd('q3', 0)} AS q75, {S.rnd('mn', 0)} AS min_price,
       {S.rnd('mx', 0)} AS max_price, {S.rnd('q1', 0)} AS safe_bid
FROM o"""


def price_histogram(spark: SparkSession, base_dir: str, bins: int = 80) -> DataFrame:
    """Equal-width histogram of each node's hourly prices, empty bins included."""
    return PR.histogram(node_hourly(spark, base_dir), "node_id", "price", bins)


def histogram_sql(values_cte: str, key: str, value: str, bins: int = 80) -> str:
    """DuckDB statement of the equal-width histogram over a CTE named ``vals``."""
    return values_cte + f""",
b0 AS (SELECT {key}, min({value}) AS mn, max({value}) AS mx FROM vals GROUP BY 1),
b AS (SELECT {key}, CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo,
             CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END AS hi FROM b0),
bw AS (SELECT {key}, lo, (hi - lo) / {float(bins)!r} AS w FROM b),
c AS (SELECT v.{key}, least(CAST(floor((v.{value} - bw.lo) / bw.w) AS INTEGER) + 1, {bins}) AS bin, count(*) AS n
      FROM vals v JOIN bw USING ({key}) GROUP BY 1, 2),
g AS (SELECT {key}, lo, w, CAST(unnest(range(1, {bins + 1})) AS INTEGER) AS bin FROM bw)
SELECT g.{key}, g.bin, g.lo + (g.bin - 1) * g.w AS bin_low, g.lo + g.bin * g.w AS bin_high,
       coalesce(c.n, 0) AS count
FROM g LEFT JOIN c ON g.{key} = c.{key} AND g.bin = c.bin"""


PRICE_HISTOGRAM_SQL = histogram_sql(
    "WITH " + S.HOURLY_PRICES + ", vals AS (SELECT node_id, price FROM hourly)", "node_id", "price"
)


def lowest_price_hours(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k cheapest hours of each node, ties to the earlier hour."""
    h = node_hourly(spark, base_dir)
    out = TS.top_k(h, ["node_id"], [F.col("price"), F.col("timestamp_h")], k)
    return out.select("node_id", F.col("rank").cast("int").alias("rank"), "timestamp_h", "price")


LOWEST_PRICE_HOURS_SQL = "WITH " + S.HOURLY_PRICES + f""",
r AS (SELECT node_id, th, price, row_number() OVER (PARTITION BY node_id ORDER BY price, th) AS rk FROM hourly)
SELECT node_id, CAST(rk AS INTEGER) AS rank, {S.instant('th')} AS timestamp_h, price FROM r WHERE rk <= 10"""


def recent_price_rows(spark: SparkSession, base_dir: str, rows: int = 72) -> DataFrame:
    """Each node's latest 72 hourly prices (three days), for the report tail."""
    h = node_hourly(spark, base_dir)
    out = TS.top_k(h, ["node_id"], [F.col("timestamp_h").desc()], rows)
    return out.select("node_id", "timestamp_h", "price")


RECENT_PRICE_ROWS_SQL = "WITH " + S.HOURLY_PRICES + f""",
r AS (SELECT node_id, th, price, row_number() OVER (PARTITION BY node_id ORDER BY th DESC) AS rk FROM hourly)
SELECT node_id, {S.instant('th')} AS timestamp_h, price FROM r WHERE rk <= 72"""


def price_lag_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price 24, 48 and 168 rows earlier in each node's hourly series."""
    h = node_hourly(spark, base_dir).select("node_id", "timestamp_h", "price")
    return TS.price_lags(h)


PRICE_LAG_FEATURES_SQL = "WITH " + S.HOURLY_PRICES + f"""
SELECT node_id, {S.instant('th')} AS timestamp_h, price,
       lag(price, 24) OVER w AS lag_24, lag(price, 48) OVER w AS lag_48, lag(price, 168) OVER w AS lag_168
FROM hourly WINDOW w AS (PARTITION BY node_id ORDER BY th)"""


def recent_zone_summary(spark: SparkSession, base_dir: str, as_of: str = "2026-01-01T00:00:00Z",
                        hours: int = 24) -> DataFrame:
    """Mean, min and max euro price per zone over the ``hours`` before ``as_of``.

    The time bounds are plain literals on ``timestamp_utc``, so they reach the Parquet scan.
    """
    end = F.to_timestamp(F.lit(as_of))
    start = end - F.expr(f"INTERVAL {hours} HOURS")
    raw = tables.dayahead_prices(spark, base_dir).where(
        (F.col("timestamp_utc") >= start) & (F.col("timestamp_utc") < end)
    )
    clean = P.settle_first_landed(raw, ["zone", "currency"])
    eur = P.to_euro("price", "currency")
    agg = clean.groupBy("zone").agg(F.avg(eur).alias("a"), F.min(eur).alias("mn"), F.max(eur).alias("mx"))
    return agg.select("zone", rnd("a", 2).alias("avg_price"), rnd("mn", 2).alias("min_price"),
                      rnd("mx", 2).alias("max_price"))


RECENT_ZONE_SUMMARY_SQL = "WITH " + S.CLEAN_PRICES + f""",
e AS (SELECT zone, CASE WHEN currency = 'TRY' THEN price / 35.0 ELSE price END AS p FROM clean
      WHERE timestamp_utc >= TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 24 HOUR
        AND timestamp_utc < TIMESTAMPTZ '2026-01-01 00:00:00+00')
SELECT zone, {S.rnd('avg(p)', 2)} AS avg_price, {S.rnd('min(p)', 2)} AS min_price,
       {S.rnd('max(p)', 2)} AS max_price FROM e GROUP BY zone"""


def approx_hourly_bid_guide(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quartiles per zone and local hour (UTC + 3 for TR, else UTC), pooled."""
    clean = clean_prices(spark, base_dir)
    local = clean.select(
        "zone",
        F.when(F.col("zone") == "TR", local_wall_clock("timestamp_utc", TR_OFFSET_HOURS))
        .otherwise(F.col("timestamp_utc").cast("timestamp_ntz")).alias("datetime"),
        "price",
    )
    return PR.approx_hourly_bid_guide(local)


def approx_zone_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate price deciles per zone over every clean interval."""
    return PR.approx_zone_quantiles(clean_prices(spark, base_dir))


def price_upsert_latest(spark: SparkSession, base_dir: str, stored: str | None = None) -> DataFrame:
    """Latest landed revision per node and interval (null prices never delete a value).

    With ``stored`` the result is merged into the stored table at that path; see
    :func:`gridlens.sources.sinks.upsert_latest_prices`.
    """
    raw = tables.dayahead_prices(spark, base_dir)
    if stored:
        from gridlens.sources.sinks import upsert_latest_prices

        return upsert_latest_prices(spark, raw, stored)
    return P.settle_latest(raw)


PRICE_UPSERT_LATEST_SQL = """
SELECT node_id, zone, timestamp_utc, price, currency, batch_id, landed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY node_id, timestamp_utc
                               ORDER BY landed_at DESC, batch_id DESC, price DESC) AS rn
  FROM dayahead_prices WHERE price IS NOT NULL) s WHERE rn = 1"""


def peak_offpeak_spread(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per node and calendar month (UTC): mean peak-hour price (08-20, Monday to Friday),
    mean off-peak price, their spread and the hours behind each, in euro, 2 dp."""
    from gridlens.functions.calendar import is_peak, weekday_monday0

    h = node_hourly(spark, base_dir, euro=True)
    peak = is_peak(F.hour("timestamp_h"), weekday_monday0("timestamp_h") >= 5)
    p = F.col("price")
    agg = h.groupBy("node_id", F.year("timestamp_h").alias("year"), F.month("timestamp_h").alias("month")).agg(
        F.avg(F.when(peak, p)).alias("pk"), F.avg(F.when(~peak, p)).alias("op"),
        F.count_if(peak).alias("peak_hours"), F.count_if(~peak).alias("offpeak_hours"),
    )
    return agg.select(
        "node_id", F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"),
        rnd("pk", 2).alias("peak_avg_price"), rnd("op", 2).alias("offpeak_avg_price"),
        rnd(F.col("pk") - F.col("op"), 2).alias("peak_offpeak_spread"),
        F.col("peak_hours").cast("bigint").alias("peak_hours"),
        F.col("offpeak_hours").cast("bigint").alias("offpeak_hours"),
    )


PEAK_OFFPEAK_SPREAD_SQL = "WITH " + S.HOURLY_EURO_PRICES + f""",
h AS (SELECT node_id, year(th) AS y, month(th) AS m, price,
             (hour(th) BETWEEN 8 AND 20) AND isodow(th) <= 5 AS peak FROM hourly),
a AS (SELECT node_id, y, m, avg(price) FILTER (WHERE peak) AS pk, avg(price) FILTER (WHERE NOT peak) AS op,
             count(*) FILTER (WHERE peak) AS peak_hours, count(*) FILTER (WHERE NOT peak) AS offpeak_hours
      FROM h GROUP BY 1, 2, 3)
SELECT node_id, CAST(y AS INTEGER) AS year, CAST(m AS INTEGER) AS month, {S.rnd('pk', 2)} AS peak_avg_price,
       {S.rnd('op', 2)} AS offpeak_avg_price, {S.rnd('pk - op', 2)} AS peak_offpeak_spread, peak_hours, offpeak_hours
FROM a"""
