"""Risk figures and hour-pair back-tests on node price series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlens.functions.rounding import rnd
from gridlens.operators import risk as R
from gridlens.operators import timeseries as TS
from gridlens.plans import sql as S
from gridlens.plans.prices import node_hourly


def hourly_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly price (2 dp) and its return against the node's previous hourly row."""
    h = node_hourly(spark, base_dir).select("node_id", "timestamp_h", rnd("price", 2).alias("price"))
    return TS.returns_pct(h, name="ret")


def return_var_cvar(spark: SparkSession, base_dir: str, confidence: float = 0.95) -> DataFrame:
    """Historical VaR and CVaR of each node's hourly returns."""
    return R.var_cvar(hourly_returns(spark, base_dir), confidence=confidence)


RETURN_VAR_CVAR_SQL = "WITH " + S.HOURLY_PRICES + f""",
p AS (SELECT node_id, th, {S.rnd('price', 2)} AS price FROM hourly),
r AS (SELECT node_id, CASE WHEN lag(price) OVER w = 0 THEN NULL
                           ELSE (price / lag(price) OVER w - 1.0) * 100.0 END AS ret
      FROM p WINDOW w AS (PARTITION BY node_id ORDER BY th)),
k AS (SELECT node_id, ret, row_number() OVER (PARTITION BY node_id ORDER BY ret) AS rn,
             count(*) OVER (PARTITION BY node_id) AS n
      FROM r WHERE ret IS NOT NULL),
a AS (SELECT node_id, max(n) AS n,
             max(ret) FILTER (WHERE rn = floor((1.0::DOUBLE - 0.95::DOUBLE) * n) + 1) AS v,
             avg(ret) FILTER (WHERE rn <= floor((1.0::DOUBLE - 0.95::DOUBLE) * n)) AS c
      FROM k GROUP BY node_id)
SELECT node_id, n AS n_returns, {S.rnd('v', 2)} AS var_95, {S.rnd('c', 2)} AS cvar_95 FROM a"""


def hour_pair_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily buy-at-11, sell-at-17 back-test per node with running and net profit."""
    return R.hour_pair_backtest(node_hourly(spark, base_dir))


BACKTEST_CTE = S.HOURLY_PRICES + """,
d AS (SELECT node_id, CAST(th AS DATE) AS date,
             max(price) FILTER (WHERE hour(th) = 11) AS buy_price,
             max(price) FILTER (WHERE hour(th) = 17) AS sell_price
      FROM hourly GROUP BY 1, 2),
t AS (SELECT node_id, date, buy_price, sell_price,
             (round_even((sell_price - buy_price) * 1e9, 0) / 1e9) AS daily_pnl FROM d
      WHERE buy_price IS NOT NULL AND sell_price IS NOT NULL)"""

HOUR_PAIR_BACKTEST_SQL = "WITH " + BACKTEST_CTE + """
SELECT node_id, date, buy_price, sell_price, daily_pnl,
       sum(daily_pnl) OVER (PARTITION BY node_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_pnl,
       daily_pnl - 1.0 AS real_pnl, abs(daily_pnl) > 10 AS flagged
FROM t"""


def backtest_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per node win/loss record and profit figures of the hour-pair strategy."""
    return R.backtest_summary(hour_pair_backtest(spark, base_dir))


BACKTEST_SUMMARY_SQL = "WITH " + BACKTEST_CTE + f""",
s AS (SELECT node_id, count(*) AS days, count(*) FILTER (WHERE daily_pnl > 0) AS wins,
             count(*) FILTER (WHERE daily_pnl < 0) AS losses, sum(daily_pnl) AS total_pnl,
             max(daily_pnl) AS best_day, min(daily_pnl) AS worst_day,
             count(*) FILTER (WHERE abs(daily_pnl) > 10) AS flagged_trades,
             coalesce(sum(daily_pnl - 1.0) FILTER (WHERE abs(daily_pnl) > 10), 0.0) AS flagged_net_pnl
      FROM t GROUP BY node_id)
SELECT node_id, days, wins, losses, {S.rnd(S.pct('wins', 'days'), 1)} AS win_rate_pct, total_pnl,
       best_day, worst_day, flagged_trades, flagged_net_pnl FROM s"""
