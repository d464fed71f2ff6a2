"""Forecasting jobs: fundamentals from the pair-series feeds, Turkish bid features, least
squares and random-forest price models per node, and the delivery-day bid report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.functions.calendar import weekday_monday0
from gridlens.functions.rounding import safe_corr
from gridlens.operators import bidding as B
from gridlens.operators import forecast as FC
from gridlens.operators.forests import TREE_SCHEMA, fit_forests, importance_table, predict_forests
from gridlens.plans import sql as S
from gridlens.plans.ingest import CONSUMPTION_CTE, GENERATION_FEED_CTE, PAIRS_CTE, WEATHER_CTE
from gridlens.plans.prices import tr_local_prices
from gridlens.session import work_folder
from gridlens.sources import feeds as FD
from gridlens.sources import payloads as PL
from gridlens.sources import tables
from gridlens.sources.sinks import cut_lineage, write_partitioned, write_table

DELIVERY_DAY = "2025-12-31"


# --- fundamentals --------------------------------------------------------------------------------
def aligned_fundamentals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly price, wind, solar and consumption per node and instant present in all four
    feeds, with renewable supply and net surplus (nulls kept and propagated)."""
    series = PL.ingest_pair_series(tables.landed_payloads(spark, base_dir), keep_nulls=True, digits=None)
    return FC.align_fundamentals(series)


ALIGNED_CTE = PAIRS_CTE + """,
first AS (SELECT feed, node_id, ts, value FROM (
    SELECT *, row_number() OVER (PARTITION BY feed, node_id, ts ORDER BY landed_at, batch_id, payload_id) AS rn
    FROM pts) s WHERE rn = 1),
al AS (SELECT node_id, ts,
              max(value) FILTER (WHERE feed = 'price_pairs') AS price_eur_mwh,
              max(value) FILTER (WHERE feed = 'wind_pairs') AS wind_mwh,
              max(value) FILTER (WHERE feed = 'solar_pairs') AS solar_mwh,
              max(value) FILTER (WHERE feed = 'load_pairs') AS consumption_mwh
       FROM first GROUP BY node_id, ts HAVING count(DISTINCT feed) = 4)"""

ALIGNED_FUNDAMENTALS_SQL = "WITH " + ALIGNED_CTE + """
SELECT node_id, ts AS timestamp, price_eur_mwh, wind_mwh, solar_mwh, consumption_mwh,
       wind_mwh + solar_mwh AS renewable_mwh, wind_mwh + solar_mwh - consumption_mwh AS net_surplus FROM al"""


DRIVERS = ("wind", "solar", "consumption", "net_surplus")


def driver_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per node, Pearson correlation of price with wind, solar, consumption and surplus."""
    a = aligned_fundamentals(spark, base_dir)
    cols = {"wind": "wind_mwh", "solar": "solar_mwh", "consumption": "consumption_mwh", "net_surplus": "net_surplus"}
    agg = a.groupBy("node_id").agg(*[safe_corr("price_eur_mwh", c).alias(d) for d, c in cols.items()])
    pairs = F.array(*[F.struct(F.lit(d).alias("driver"), F.col(d).alias("corr")) for d in DRIVERS])
    return agg.select("node_id", F.explode(pairs).alias("p")).select("node_id", "p.driver", "p.corr")


DRIVER_CORRELATION_SQL = "WITH " + ALIGNED_CTE + """,
d AS (SELECT node_id, price_eur_mwh AS p, unnest(['wind', 'solar', 'consumption', 'net_surplus']) AS driver,
             unnest([wind_mwh, solar_mwh, consumption_mwh, wind_mwh + solar_mwh - consumption_mwh]) AS x FROM al),
c AS (SELECT node_id, driver,
             CASE WHEN stddev_samp(p) FILTER (WHERE x IS NOT NULL) * stddev_samp(x) FILTER (WHERE p IS NOT NULL) > 0
                  THEN covar_samp(p, x) FILTER (WHERE p IS NOT NULL AND x IS NOT NULL)
                       / (stddev_samp(p) FILTER (WHERE x IS NOT NULL) * stddev_samp(x) FILTER (WHERE p IS NOT NULL))
             END AS corr
      FROM d GROUP BY 1, 2)
SELECT node_id, driver, corr FROM c"""


def fundamental_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten-feature training table per node and instant, with the price as label."""
    return FC.fundamental_features(aligned_fundamentals(spark, base_dir))


FEATURES_CTE = ALIGNED_CTE + """,
b AS (SELECT node_id, ts, solar_mwh AS solar, wind_mwh AS wind, consumption_mwh AS consumption,
             price_eur_mwh AS label FROM al
      WHERE solar_mwh IS NOT NULL AND wind_mwh IS NOT NULL AND consumption_mwh IS NOT NULL AND price_eur_mwh IS NOT NULL),
l AS (SELECT *, lag(label, 24) OVER w AS lag_24, lag(label, 48) OVER w AS lag_48, lag(label, 168) OVER w AS lag_168
      FROM b WINDOW w AS (PARTITION BY node_id ORDER BY ts)),
ff AS (SELECT node_id, ts, CAST(hour(timezone('UTC', ts)) AS INTEGER) AS hour,
              CAST(month(timezone('UTC', ts)) AS INTEGER) AS month,
              CAST(isodow(timezone('UTC', ts)) - 1 AS INTEGER) AS dayofweek,
              solar, wind, consumption, solar + wind - consumption AS net_surplus, lag_24, lag_48, lag_168, label
       FROM l WHERE lag_24 IS NOT NULL AND lag_48 IS NOT NULL AND lag_168 IS NOT NULL)"""

FUNDAMENTAL_FEATURES_SQL = "WITH " + FEATURES_CTE + """
SELECT node_id, ts AS timestamp, hour, month, dayofweek, solar, wind, consumption, net_surplus,
       lag_24, lag_48, lag_168, label FROM ff"""


def chronological_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train/test label per node and instant: the latest fifth of each node is test."""
    split = FC.chronological_split(fundamental_features(spark, base_dir), "timestamp")
    return split.select("node_id", "timestamp", "split")


CHRONOLOGICAL_SPLIT_SQL = "WITH " + FEATURES_CTE + """,
sp AS (SELECT node_id, ts, row_number() OVER (PARTITION BY node_id ORDER BY ts) AS rn,
              count(*) OVER (PARTITION BY node_id) AS n FROM ff)
SELECT node_id, ts AS timestamp,
       CASE WHEN rn > n - ceil(0.2::DOUBLE * n) THEN 'test' ELSE 'train' END AS split FROM sp"""


def linear_price_forecast(spark: SparkSession, base_dir: str, model_dir: str | None = None) -> DataFrame:
    """Least-squares price forecast per node on the ten fundamental features, scored on
    the chronological test rows.  With ``model_dir`` the coefficients are saved there."""
    split = FC.chronological_split(fundamental_features(spark, base_dir), "timestamp")
    feats = list(FC.FUNDAMENTAL_FEATURES)
    coefs = FC.fit_linear(split.where(F.col("split") == "train"), feats)
    if model_dir:
        write_table(FC.coefficient_table(coefs, feats), model_dir)
    pred = FC.predict_linear(coefs, split.where(F.col("split") == "test"), feats)
    return pred.select("node_id", "timestamp", F.col("label").alias("actual"), "predicted")


def linear_forecast_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per node: test rows, mean absolute error and R squared of the least-squares model."""
    return FC.forecast_metrics(linear_price_forecast(spark, base_dir))


def _stored_forests(forests: DataFrame, path: str | None) -> DataFrame:
    """Save the trees at ``path``, if any, and go on from the saved table."""
    if not path:
        return forests
    write_table(forests, path)
    return forests.sparkSession.read.schema(forests.schema).parquet(path)


def fundamental_forest_forecast(spark: SparkSession, base_dir: str, model_dir: str | None = None) -> DataFrame:
    """Random-forest price forecast per node (100 trees, depth 10) on the ten fundamental
    features, scored on the chronological test rows.  With ``model_dir`` the trees are saved there."""
    split = FC.chronological_split(fundamental_features(spark, base_dir), "timestamp")
    feats = FC.FUNDAMENTAL_FEATURES
    forests = _stored_forests(fit_forests(split.where(F.col("split") == "train"), feats, depth=10), model_dir)
    pred = predict_forests(forests, split.where(F.col("split") == "test"), feats)
    return pred.select("node_id", "timestamp", F.col("label").alias("actual"), "predicted")


def fundamental_forest_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per node: test rows, MAE and R squared of the fundamental price forest."""
    return FC.forecast_metrics(fundamental_forest_forecast(spark, base_dir))


# --- Turkish bid model ----------------------------------------------------------------------------
def bid_inputs(spark: SparkSession, base_dir: str):
    """The four local-hour Turkish inputs: prices, weather, generation and consumption."""
    prices = tr_local_prices(spark, base_dir)
    weather = PL.ingest_weather_arrays(tables.landed_payloads(spark, base_dir))
    gen = FD.normalize_generation(tables.realtime_generation(spark, base_dir))
    cons = FD.normalize_consumption(tables.realtime_consumption(spark, base_dir))
    return prices, weather, gen, cons


def bid_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sixteen-feature training table per Turkish node and local hour."""
    return FC.bid_features(*bid_inputs(spark, base_dir))


BID_FEATURES_SQL = "WITH " + S.TR_LOCAL_PRICES + "," + WEATHER_CTE + "," + GENERATION_FEED_CTE + "," + CONSUMPTION_CTE + """,
j AS (SELECT tr.node_id, tr.dt, tr.price, w.temperature_2m, w.cloudcover, w.windspeed_10m, w.shortwave_radiation,
             g.total, g.wind, g.sun, g.river, g.geothermal, g.renewable, g.re_share, c.consumption_mwh
      FROM tr JOIN weather w ON tr.node_id = w.node_id AND tr.dt = w.dt
              JOIN gen g ON tr.node_id = g.node_id AND tr.dt = g.dt
              JOIN cons c ON tr.node_id = c.node_id AND tr.dt = c.dt),
jn AS (SELECT * FROM j WHERE COLUMNS(*) IS NOT NULL),
l AS (SELECT *, lag(price, 24) OVER w AS lag_24, lag(price, 168) OVER w AS lag_168
      FROM jn WINDOW w AS (PARTITION BY node_id ORDER BY dt))
SELECT node_id, dt AS datetime, CAST(hour(dt) AS INTEGER) AS hour, CAST(month(dt) AS INTEGER) AS month,
       CAST(isodow(dt) - 1 AS INTEGER) AS dayofweek, CAST(isodow(dt) >= 6 AS INTEGER) AS is_weekend,
       temperature_2m, cloudcover, windspeed_10m, shortwave_radiation, renewable, wind, sun,
       consumption_mwh AS consumption, renewable - consumption_mwh AS net_surplus, re_share, lag_24, lag_168,
       price AS label
FROM l WHERE lag_24 IS NOT NULL AND lag_168 IS NOT NULL"""


def train_bid_forests(rows: DataFrame, keys=("node_id",)) -> DataFrame:
    """The bid price forest (100 trees, depth 12) of each key, fitted to rows of :func:`bid_features`."""
    return fit_forests(rows, FC.BID_FEATURES, keys=keys, depth=12)


def bid_price_forecast(spark: SparkSession, base_dir: str, model_dir: str | None = None) -> DataFrame:
    """Random-forest day-ahead price forecast per Turkish node, on the test hours.

    The first 80 % of a node's rows in time train its forest.  With ``model_dir`` the trees are saved there.
    """
    split = FC.chronological_split(bid_features(spark, base_dir), "datetime")
    forests = _stored_forests(train_bid_forests(split.where(F.col("split") == "train")), model_dir)
    pred = predict_forests(forests, split.where(F.col("split") == "test"), FC.BID_FEATURES)
    return pred.select("node_id", "datetime", F.col("label").alias("actual"), "predicted")


def bid_forecast_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per node: test rows, MAE and R squared of the bid price forest."""
    return FC.forecast_metrics(bid_price_forecast(spark, base_dir))


def feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Impurity importances of each node's bid price forest, ranked."""
    split = FC.chronological_split(bid_features(spark, base_dir), "datetime")
    return importance_table(train_bid_forests(split.where(F.col("split") == "train")), FC.BID_FEATURES)


def _day_start(day: str):
    return F.to_timestamp_ntz(F.lit(f"{day} 00:00:00"))


def estimated_inputs(weather: DataFrame) -> DataFrame:
    """Model inputs estimated from the weather of hours to come; nulls propagate.

    ``sun = 0.05 * radiation``; ``renewable = 15000 + 10 * sun``; ``consumption =
    max(35000 - 200 * temperature, 20000)``; ``re_share = min(renewable / 45000 * 100, 80)``;
    ``wind = 5000``.
    """
    temp, rad = F.col("temperature_2m"), F.col("shortwave_radiation")
    sun = F.lit(0.05) * rad
    renewable = F.lit(15000.0) + F.lit(10.0) * sun
    consumption = F.when(temp.isNotNull(), F.greatest(F.lit(35000.0) - F.lit(200.0) * temp, F.lit(20000.0)))
    re_share = F.when(renewable.isNotNull(), F.least(renewable / F.lit(45000.0) * F.lit(100.0), F.lit(80.0)))
    dow = weekday_monday0("datetime")
    return weather.select(
        "node_id", "datetime",
        F.hour("datetime").cast("int").alias("hour"),
        F.month("datetime").cast("int").alias("month"),
        dow.alias("dayofweek"),
        (dow >= 5).cast("int").alias("is_weekend"),
        "temperature_2m", "cloudcover", "windspeed_10m", "shortwave_radiation",
        sun.alias("sun"), renewable.alias("renewable"), F.lit(5000.0).alias("wind"),
        consumption.alias("consumption"), re_share.alias("re_share"),
        (renewable - consumption).alias("net_surplus"),
    )


def delivery_day_inputs(weather: DataFrame, history: DataFrame, day: str = DELIVERY_DAY) -> DataFrame:
    """Estimated model inputs for each local hour of ``day`` with weather; the lags are the
    latest and seventh latest price at that hour before the day."""
    start = _day_start(day)
    base = estimated_inputs(weather.where((F.col("datetime") >= start) & (F.col("datetime") < start + F.expr("INTERVAL 1 DAY"))))
    lags = B.latest_same_hour(history.where(F.col("datetime") < start))
    joined = base.join(lags, ["node_id", "hour"], "left")
    return joined.select(*base.columns, F.col("lag_24h").alias("lag_24"), F.col("lag_168h").alias("lag_168"))


def delivery_day_features(spark: SparkSession, base_dir: str, day: str = DELIVERY_DAY) -> DataFrame:
    """Estimated inputs for each local hour of the delivery day per Turkish node."""
    weather = PL.ingest_weather_arrays(tables.landed_payloads(spark, base_dir))
    out = delivery_day_inputs(weather, tr_local_prices(spark, base_dir), day)
    return out.select(
        "node_id", "datetime", "hour", "month", "dayofweek", "is_weekend", "temperature_2m",
        "shortwave_radiation", "sun", "renewable", "wind", "consumption", "re_share", "net_surplus",
        "lag_24", "lag_168",
    )


DELIVERY_DAY_FEATURES_SQL = "WITH " + S.TR_LOCAL_PRICES + "," + WEATHER_CTE + """,
h AS (SELECT * FROM tr WHERE dt < TIMESTAMP '2025-12-31 00:00:00'),
r AS (SELECT node_id, hour(dt) AS hour, price,
             row_number() OVER (PARTITION BY node_id, hour(dt) ORDER BY dt DESC) AS rn FROM h),
p AS (SELECT node_id, hour, max(price) FILTER (WHERE rn = 1) AS latest, max(price) FILTER (WHERE rn = 7) AS nth
      FROM r GROUP BY 1, 2),
nm AS (SELECT node_id, avg(price) AS mean FROM h GROUP BY 1),
d AS (SELECT * FROM weather WHERE dt >= TIMESTAMP '2025-12-31 00:00:00' AND dt < TIMESTAMP '2026-01-01 00:00:00'),
e AS (SELECT node_id, dt, CAST(hour(dt) AS INTEGER) AS hour, CAST(month(dt) AS INTEGER) AS month,
             CAST(isodow(dt) - 1 AS INTEGER) AS dayofweek, CAST(isodow(dt) >= 6 AS INTEGER) AS is_weekend,
             temperature_2m, shortwave_radiation, 0.05 * shortwave_radiation AS sun,
             15000.0 + 10.0 * (0.05 * shortwave_radiation) AS renewable, 5000.0 AS wind,
             CASE WHEN temperature_2m IS NOT NULL THEN greatest(35000.0 - 200.0 * temperature_2m, 20000.0) END AS consumption
      FROM d)
SELECT e.node_id, e.dt AS datetime, e.hour, e.month, e.dayofweek, e.is_weekend, e.temperature_2m,
       e.shortwave_radiation, e.sun, e.renewable, e.wind, e.consumption,
       CASE WHEN e.renewable IS NOT NULL THEN least(e.renewable / 45000.0 * 100.0, 80.0) END AS re_share,
       e.renewable - e.consumption AS net_surplus,
       CASE WHEN nm.node_id IS NULL THEN NULL ELSE coalesce(p.latest, nm.mean) END AS lag_24,
       CASE WHEN nm.node_id IS NULL THEN NULL ELSE coalesce(p.nth, p.latest, nm.mean) END AS lag_168
FROM e LEFT JOIN p ON e.node_id = p.node_id AND e.hour = p.hour LEFT JOIN nm ON e.node_id = nm.node_id"""


def bid_report(spark: SparkSession, base_dir: str, day: str = DELIVERY_DAY, output: str | None = None,
               models: str | None = None) -> DataFrame:
    """Delivery-day bid report per Turkish node and local hour: the bid forest's forecast,
    band, recommended bid, historical acceptance and risk class.

    ``models`` names the stored forests to score with, as :func:`bid_price_forecast` or
    :func:`~gridlens.plans.bid_models.stored_model_bids` saved them.  Without it the forests are
    trained on the first 80 % of each node's rows and stored in a new folder first.

    Bid statistics use the whole first-landed price history at each hour, including the
    model's test period (a known look-ahead, kept so reports stay comparable).  With ``output`` the report is
    written partitioned by delivery day.
    """
    weather = PL.ingest_weather_arrays(tables.landed_payloads(spark, base_dir))
    history = tr_local_prices(spark, base_dir)
    if not models:
        models = work_folder(spark, "bid-models")
        # Training and the report both need them; they are read and parsed once.
        weather, history = cut_lineage(weather), cut_lineage(history)
        generation, consumption = bid_inputs(spark, base_dir)[2:]
        split = FC.chronological_split(FC.bid_features(history, weather, generation, consumption), "datetime")
        write_table(train_bid_forests(split.where(F.col("split") == "train")), models)
    forests = spark.read.schema(f"node_id bigint, {TREE_SCHEMA}").parquet(models)
    pred = predict_forests(forests, delivery_day_inputs(weather, history, day), FC.BID_FEATURES)
    report = B.recommend_bids(pred.select("node_id", "hour", F.col("predicted").alias("f")), history)
    if output:
        write_partitioned(report.withColumn("delivery_day", F.lit(day).cast("date")), output, ["delivery_day"])
    return report
