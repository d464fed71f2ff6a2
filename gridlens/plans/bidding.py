"""Turkish-zone bidding jobs on the same-hour price history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.operators import bidding as B
from gridlens.plans import sql as S
from gridlens.plans.prices import tr_local_prices


def latest_same_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest and seventh latest price per node and local hour, as tomorrow's lag inputs."""
    return B.latest_same_hour(tr_local_prices(spark, base_dir))


LATEST_SAME_HOUR_SQL = "WITH " + S.TR_LOCAL_PRICES + """,
r AS (SELECT node_id, hour(dt) AS hour, price,
             row_number() OVER (PARTITION BY node_id, hour(dt) ORDER BY dt DESC) AS rn FROM tr),
p AS (SELECT node_id, hour, max(price) FILTER (WHERE rn = 1) AS latest,
             max(price) FILTER (WHERE rn = 7) AS nth FROM r GROUP BY 1, 2),
nodes AS (SELECT node_id, avg(price) AS mean FROM tr GROUP BY 1),
g AS (SELECT node_id, mean, unnest(range(0, 24)) AS hour FROM nodes)
SELECT g.node_id, CAST(g.hour AS INTEGER) AS hour, coalesce(p.latest, g.mean) AS lag_24h,
       coalesce(p.nth, p.latest, g.mean) AS lag_168h
FROM g LEFT JOIN p ON g.node_id = p.node_id AND g.hour = p.hour"""


def bid_rules_naive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bid band, bid, acceptance and risk per node and local hour, with the latest
    same-hour price standing in for a model forecast."""
    hist = tr_local_prices(spark, base_dir)
    # One aggregate gives both the stand-in forecast (latest price) and the hour statistics.
    stats = B.hour_statistics(hist)
    return B.recommend_bids(stats.select("node_id", "hour", F.col("latest").alias("f")), hist, stats=stats)


BID_RULES_CTE = S.TR_LOCAL_PRICES + """,
h AS (SELECT node_id, CAST(hour(dt) AS INTEGER) AS hour, dt, price FROM tr),
st AS (SELECT node_id, hour, arg_max(price, dt) AS f, stddev_samp(price) AS sd,
              quantile_cont(price, 0.25) AS qv FROM h GROUP BY 1, 2),
b AS (SELECT node_id, hour, f, CASE WHEN sd IS NULL THEN 0.0 ELSE greatest(0.0, f - 0.5 * sd) END AS lower,
             f + 0.5 * sd AS upper, least(f * 0.85, qv) AS bid FROM st),
a AS (SELECT h.node_id, h.hour, avg(CASE WHEN h.price >= b.bid THEN 1.0 ELSE 0.0 END) * 100.0 AS acc
      FROM h JOIN b ON h.node_id = b.node_id AND h.hour = b.hour GROUP BY 1, 2),
rep AS (SELECT b.*, a.acc, CASE WHEN a.acc >= 85 THEN 'LOW' WHEN a.acc >= 75 THEN 'MED' ELSE 'HIGH' END AS risk
        FROM b JOIN a ON b.node_id = a.node_id AND b.hour = a.hour)"""

BID_RULES_NAIVE_SQL = "WITH " + BID_RULES_CTE + f"""
SELECT node_id, hour, {S.rnd('f', 0)} AS ptf_forecast, {S.rnd('lower', 0)} AS lower_bound,
       {S.rnd('upper', 0)} AS upper_bound, {S.rnd('bid', 0)} AS recommended_bid,
       {S.rnd('acc', 1)} AS acceptance_pct, risk FROM rep"""


def bid_risk_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per node: delivery hours in each risk class of the naive bid rules, and LOW hours."""
    return B.bid_risk_summary(bid_rules_naive(spark, base_dir))


BID_RISK_SUMMARY_SQL = "WITH " + BID_RULES_CTE + """
SELECT node_id, count(*) FILTER (WHERE risk = 'LOW') AS low_hours,
       count(*) FILTER (WHERE risk = 'MED') AS med_hours,
       count(*) FILTER (WHERE risk = 'HIGH') AS high_hours,
       coalesce(list_sort(list(hour) FILTER (WHERE risk = 'LOW')), []::INTEGER[]) AS low_hour_list
FROM rep GROUP BY node_id"""
