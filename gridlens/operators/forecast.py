"""Feature tables, chronological splits and per-node price models.

* Least squares is solved from per-node sufficient statistics: one Spark aggregate computes
  means and (population) covariances of the features and label per node, a pandas function
  solves the small normal equations of each node (one row in, one row out), and predictions
  are a JVM-side dot product after a join with the coefficient table.  The data never
  leaves the executors and each node costs O(features^2) memory however long its series.
* Regression forests are in :mod:`gridlens.operators.forests`.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.calendar import weekday_monday0
from gridlens.operators.timeseries import price_lags

FUNDAMENTAL_FEATURES = (
    "hour", "month", "dayofweek", "solar", "wind", "consumption", "net_surplus", "lag_24", "lag_48", "lag_168",
)
BID_FEATURES = (
    "hour", "month", "dayofweek", "is_weekend", "temperature_2m", "cloudcover", "windspeed_10m",
    "shortwave_radiation", "renewable", "wind", "sun", "consumption", "net_surplus", "re_share", "lag_24", "lag_168",
)

PAIR_COLUMNS = {
    "price_pairs": "price_eur_mwh",
    "wind_pairs": "wind_mwh",
    "solar_pairs": "solar_mwh",
    "load_pairs": "consumption_mwh",
}


def align_fundamentals(series: DataFrame) -> DataFrame:
    """Wide hourly table of the four pair-series feeds per node and instant.

    ``series`` is long (``feed, node_id, timestamp, value``, one row per key, values may
    be null).  The inner join of the four feeds is written as one aggregate on (node,
    instant) that keeps the keys present in every feed.
    """
    aggs = []
    present = []
    for feed, name in PAIR_COLUMNS.items():
        aggs.append(F.max(F.when(F.col("feed") == feed, F.col("value"))).alias(name))
        aggs.append(F.count_if(F.col("feed") == feed).alias(f"_{name}"))
        present.append(F.col(f"_{name}") > 0)
    wide = series.groupBy("node_id", "timestamp").agg(*aggs)
    cond = present[0]
    for c in present[1:]:
        cond = cond & c
    out = wide.where(cond).select("node_id", "timestamp", *PAIR_COLUMNS.values())
    renewable = F.col("wind_mwh") + F.col("solar_mwh")
    return out.select("*", renewable.alias("renewable_mwh"), (renewable - F.col("consumption_mwh")).alias("net_surplus"))


def fundamental_features(aligned: DataFrame) -> DataFrame:
    """Ten features per node and instant: UTC calendar, supply, demand, surplus and the
    price 24, 48 and 168 rows earlier.  Rows with a null or a missing lag are dropped."""
    base = aligned.select(
        "node_id", "timestamp",
        F.col("solar_mwh").alias("solar"), F.col("wind_mwh").alias("wind"),
        F.col("consumption_mwh").alias("consumption"), F.col("price_eur_mwh").alias("label"),
    ).dropna()
    base = base.withColumn("net_surplus", F.col("solar") + F.col("wind") - F.col("consumption"))
    lagged = price_lags(base, ts="timestamp", value="label", lags=(24, 48, 168))
    lagged = lagged.dropna(subset=["lag_24", "lag_48", "lag_168"])
    return lagged.select(
        "node_id", "timestamp",
        F.hour("timestamp").cast("int").alias("hour"),
        F.month("timestamp").cast("int").alias("month"),
        weekday_monday0("timestamp").alias("dayofweek"),
        "solar", "wind", "consumption", "net_surplus", "lag_24", "lag_48", "lag_168", "label",
    )


def bid_features(prices: DataFrame, weather: DataFrame, generation: DataFrame, consumption: DataFrame) -> DataFrame:
    """Sixteen features per node and local hour from day-ahead prices (``node_id, datetime,
    price``), weather, real-time generation and consumption, all on local wall clocks.

    The four feeds are inner-joined on (node_id, datetime); rows with any null are dropped;
    then the price 24 and 168 rows earlier is attached and rows lacking it are dropped.
    """
    keys = ["node_id", "datetime"]
    j = (
        prices.select(*keys, "price")
        .join(weather.select(*keys, "temperature_2m", "cloudcover", "windspeed_10m", "shortwave_radiation"), keys)
        .join(generation.select(*keys, "total", "wind", "sun", "river", "geothermal", "renewable", "re_share"), keys)
        .join(consumption.select(*keys, "consumption_mwh"), keys)
        .dropna()
    )
    lagged = price_lags(j, ts="datetime", value="price", lags=(24, 168)).dropna(subset=["lag_24", "lag_168"])
    dow = weekday_monday0("datetime")
    return lagged.select(
        "node_id", "datetime",
        F.hour("datetime").cast("int").alias("hour"),
        F.month("datetime").cast("int").alias("month"),
        dow.alias("dayofweek"),
        (dow >= 5).cast("int").alias("is_weekend"),
        "temperature_2m", "cloudcover", "windspeed_10m", "shortwave_radiation", "renewable", "wind", "sun",
        F.col("consumption_mwh").alias("consumption"),
        (F.col("renewable") - F.col("consumption_mwh")).alias("net_surplus"),
        "re_share", "lag_24", "lag_168",
        F.col("price").alias("label"),
    )


def chronological_split(df: DataFrame, ts: str, keys=("node_id",), test: float = 0.2) -> DataFrame:
    """Label each key's rows ``train``/``test`` by time: the last ``ceil(test * n)`` rows
    (computed in double arithmetic) are the test set.  No shuffling of rows."""
    w = Window.partitionBy(*keys)
    rn = F.row_number().over(w.orderBy(ts))
    n = F.count(F.lit(1)).over(w)
    out = df.withColumn("_rn", rn).withColumn("_n", n)
    n_test = F.ceil(F.lit(test) * F.col("_n"))
    return out.withColumn("split", F.when(F.col("_rn") > F.col("_n") - n_test, "test").otherwise("train")).drop("_rn", "_n")


# --- least squares -----------------------------------------------------------------------------
def _moment_aggregates(features, label):
    cols = list(features) + [label]
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.avg(c).alias(f"m_{i}") for i, c in enumerate(cols)]
    for i in range(len(cols)):
        for j in range(i, len(cols)):
            aggs.append(F.covar_pop(cols[i], cols[j]).alias(f"c_{i}_{j}"))
    return aggs


def _solver(k: int):
    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        row = pdf.iloc[0]
        m = np.array([row[f"m_{i}"] for i in range(k + 1)], dtype=float)
        c = np.zeros((k + 1, k + 1))
        for i in range(k + 1):
            for j in range(i, k + 1):
                c[i, j] = c[j, i] = row[f"c_{i}_{j}"]
        sxx, sxy = c[:k, :k], c[:k, k]
        sd = np.sqrt(np.clip(np.diag(sxx), 0.0, None))
        scale = np.where(sd > 0, sd, 1.0)
        r = sxx / np.outer(scale, scale)
        gamma, *_ = np.linalg.lstsq(r, sxy / scale, rcond=1e-10)
        beta = np.where(sd > 0, gamma / scale, 0.0)
        intercept = m[k] - float(beta @ m[:k])
        out = {"node_id": [row["node_id"]], "intercept": [intercept], "train_rows": [int(row["n"])]}
        for i in range(k):
            out[f"b_{i}"] = [float(beta[i])]
        return pd.DataFrame(out)

    return solve


def fit_linear(train: DataFrame, features, label: str = "label", key: str = "node_id") -> DataFrame:
    """Ordinary least squares with an intercept per key, as a coefficient table.

    Collinear features (net surplus is a linear combination of three others) get the
    minimum-norm solution of the standardised normal equations; predictions do not depend
    on the choice.
    """
    k = len(features)
    moments = train.groupBy(key).agg(*_moment_aggregates(features, label)).withColumnRenamed(key, "node_id")
    schema = "node_id bigint, intercept double, train_rows bigint, " + ", ".join(f"b_{i} double" for i in range(k))
    coefs = moments.groupBy("node_id").applyInPandas(_solver(k), schema)
    return coefs.withColumnRenamed("node_id", key)


def predict_linear(coefs: DataFrame, rows: DataFrame, features, key: str = "node_id") -> DataFrame:
    """``intercept + sum(b_i * x_i)`` for each row, joined to its key's coefficients."""
    pred = F.col("intercept")
    for i, f in enumerate(features):
        pred = pred + F.col(f"b_{i}") * F.col(f)
    return rows.join(coefs, key).withColumn("predicted", pred)


def coefficient_table(coefs: DataFrame, features, key: str = "node_id") -> DataFrame:
    """Long form of the coefficients (``node_id, term, coefficient``), for storage."""
    terms = [F.struct(F.lit("intercept").alias("term"), F.col("intercept").alias("coefficient"))]
    terms += [F.struct(F.lit(f).alias("term"), F.col(f"b_{i}").alias("coefficient")) for i, f in enumerate(features)]
    return coefs.select(key, F.explode(F.array(*terms)).alias("t")).select(key, "t.term", "t.coefficient")


def forecast_metrics(predictions: DataFrame, key: str = "node_id", actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Per key: test rows, mean absolute error and R squared (null for a constant actual)."""
    e = F.col(actual) - F.col(predicted)
    agg = predictions.groupBy(key).agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg(F.abs(e)).alias("mae"),
        F.sum(e * e).alias("sse"),
        F.var_pop(actual).alias("vp"),
    )
    sst = F.col("vp") * F.col("test_rows")
    return agg.select(
        key,
        F.col("test_rows").cast("bigint").alias("test_rows"),
        "mae",
        F.when(sst > 0, F.lit(1.0) - F.col("sse") / sst).alias("r2"),
    )
