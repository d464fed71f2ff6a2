"""The enriched hourly price history built from landed pair-series price blocks.

Batch form: :func:`price_history_refresh` computes the whole table from the landed blocks.
Incremental form: :func:`refresh_price_history` merges one landing of blocks into a stored
history and :func:`import_price_history` an existing CSV history; both recompute the features of
the rows that a change reaches and rewrite only the dates of those rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.functions.calendar import calendar_columns, is_peak
from gridlens.functions.rounding import rnd
from gridlens.operators.timeseries import reachable_days, rolling_features
from gridlens.sources import payloads as PL
from gridlens.sources import tables
from gridlens.sources.sinks import cut_lineage, of_dates, read_stored, write_partitioned
from gridlens.sources.tables import read_series_csv

POINT_COLUMNS = ["node_id", "timestamp", "price_eur_mwh", "landed_at", "batch_id", "payload_id"]


def price_points(payloads: DataFrame) -> DataFrame:
    """Non-null price pairs (2 dp) of the well-formed price blocks, with landing order."""
    pts = PL.pair_points(payloads, ("price_pairs",)).where(F.col("value").isNotNull())
    return pts.select("node_id", "timestamp", rnd("value", 2).alias("price_eur_mwh"), "landed_at", "batch_id", "payload_id")


def first_landed_points(points: DataFrame) -> DataFrame:
    """One price per node and instant: earliest landed_at, then batch_id, then payload_id."""
    return PL.first_landed(points, ["node_id", "timestamp"], ["landed_at", "batch_id", "payload_id"],
                           ["price_eur_mwh", "landed_at", "batch_id", "payload_id"]).select(*POINT_COLUMNS)


def history_features(points: DataFrame) -> DataFrame:
    """UTC calendar, rolling 24/168-row means, 24-row deviation and flags per node."""
    base = points.select("node_id", "timestamp", "price_eur_mwh")
    rolled = rolling_features(base, ts="timestamp", value="price_eur_mwh")
    cal = calendar_columns("timestamp")
    return rolled.select(
        "node_id", "timestamp", "price_eur_mwh",
        cal["date"].alias("date"), cal["hour"].alias("hour"), cal["weekday"].alias("weekday"),
        cal["is_weekend"].alias("is_weekend"), cal["month"].alias("month"), cal["year"].alias("year"),
        "price_ma24h", "price_ma7d", "price_std24h",
        (F.col("price_eur_mwh") < 0).alias("negative_price"),
        is_peak(cal["hour"], cal["is_weekend"]).alias("is_peak"),
    )


def price_history_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """The enriched hourly price history of every node from all landed price blocks."""
    payloads = tables.landed_payloads(spark, base_dir)
    return history_features(first_landed_points(price_points(payloads)))


def refresh_price_history(spark: SparkSession, payloads: DataFrame, store: str) -> DataFrame:
    """Merge newly landed price blocks into the stored history under ``store`` and return the history.

    The earliest landing of a price wins, so replaying a landing changes nothing.
    """
    return merge_history(spark, first_landed_points(price_points(payloads)), store)


def import_price_history(spark: SparkSession, csv: str, store: str) -> DataFrame:
    """Take an existing price history over into ``store`` and return the stored history.

    ``csv`` is an export with the columns ``node_id, timestamp, price_eur_mwh``; others are ignored, as features
    are computed anew.  Its prices replace stored ones and win over landings still to come.  Rows without
    node, time or price are skipped; of repeated instants the lowest price counts.
    """
    series = read_series_csv(spark, csv, "node_id bigint, timestamp timestamp, price_eur_mwh double", ["timestamp"])
    # An unknown landing time sorts before every known one.
    points = series.dropna().groupBy("node_id", "timestamp").agg(F.min("price_eur_mwh").alias("price_eur_mwh")).select(
        "*", F.lit(None).cast("timestamp").alias("landed_at"), F.lit(None).cast("bigint").alias("batch_id"),
        F.lit(None).cast("bigint").alias("payload_id"),
    )
    return merge_history(spark, points, store, prefer="incoming")


def merge_history(spark: SparkSession, incoming: DataFrame, store: str, prefer: str = "landed") -> DataFrame:
    """Merge price points into a stored history and recompute the features that they change.

    ``store/points`` holds one point per node and instant, ``store/history`` the enriched table, both by date.
    Of a stored and an incoming price of one instant, ``prefer`` keeps the ``stored`` one, the ``incoming`` one
    or the one that ``landed`` first.  Only dates with new or changed rows are rewritten.  The points are
    written last: a run that was cut off finds the same changes again.
    """
    points_path, history_path = f"{store}/points", f"{store}/history"
    incoming = cut_lineage(incoming.select(*POINT_COLUMNS).withColumn("date", F.to_date("timestamp")))
    stored = read_stored(spark, points_path, incoming.schema)
    stored = incoming.limit(0) if stored is None else stored
    same_dates = of_dates(stored, incoming)
    both = same_dates.withColumn("new", F.lit(False)).unionByName(incoming.withColumn("new", F.lit(True)))
    rank = {"stored": F.col("new"), "incoming": ~F.col("new"), "landed": F.lit(False)}[prefer]
    # A stored row wins ties, so that it isn't written again.
    order = F.struct(rank.alias("rank"), "landed_at", "batch_id", "payload_id", "price_eur_mwh", "new")
    merged = both.groupBy("node_id", "date", "timestamp").agg(
        F.min(order).alias("w"), F.max(F.when(~F.col("new"), F.col("price_eur_mwh"))).alias("old")
    )
    merged = cut_lineage(merged.select("node_id", "timestamp", "w.*", "date", "old"))
    replaced = merged.where("new")
    changed = replaced.where("not old <=> price_eur_mwh").select("node_id", "date").distinct()
    now = stored.join(F.broadcast(merged.select("date").distinct()), "date", "left_anti").unionByName(merged.select(incoming.columns))
    update_history(now, changed, history_path)
    if not replaced.isEmpty():
        write_partitioned(of_dates(merged, replaced).select(incoming.columns), points_path, ["date"])
    history = history_features(incoming)
    return spark.read.schema(history.schema).parquet(history_path).select(history.columns)


#: Rolling windows reach back this many rows before the row that they describe.
CONTEXT_ROWS = 167


def update_history(points: DataFrame, changed: DataFrame, history_path: str) -> None:
    """Recompute the features that changed points reach, and rewrite the dates of those rows.

    ``points`` are all points after the change, ``changed`` the (node_id, date) of new or changed ones.  Each
    node's reach follows from its own number of rows a day: a node with few rows reaches further, but
    makes no other node's features be computed again.  Their rows on rewritten dates are copied.
    """
    spark = points.sparkSession
    days = points.join(changed.select("node_id").distinct(), "node_id", "left_semi").groupBy("node_id", "date").agg(F.count("*").alias("n"))
    marked = days.join(changed.withColumn("changed", F.lit(True)), ["node_id", "date"], "left")
    reach = cut_lineage(reachable_days(marked.withColumn("changed", F.coalesce("changed", F.lit(False))), CONTEXT_ROWS))
    affected = reach.where("affected").select("node_id", "date")
    seen = of_dates(points, reach).join(reach, ["node_id", "date"], "left_semi")
    fresh = history_features(seen).join(affected, ["node_id", "date"], "left_semi")
    stored = read_stored(spark, history_path, fresh.schema)
    if stored is not None:
        others = of_dates(stored, affected).join(affected, ["node_id", "date"], "left_anti")
        fresh = cut_lineage(fresh.unionByName(others))
    write_partitioned(fresh, history_path, ["date"])


PRICE_HISTORY_REFRESH_SQL = """
WITH pj AS (SELECT node_id, payload_id, batch_id, landed_at,
                   unnest(CAST(json_extract(payload, '$.series') AS DOUBLE[][])) AS pair
            FROM landed_payloads WHERE feed = 'price_pairs' AND json_valid(payload)),
pts AS (SELECT node_id, payload_id, batch_id, landed_at, make_timestamptz(CAST(pair[1] AS BIGINT) * 1000) AS ts,
               CAST(round_even(CAST(pair[2] AS DECIMAL(38,9)), 2) AS DOUBLE) AS price
        FROM pj WHERE pair[1] IS NOT NULL AND pair[2] IS NOT NULL),
k AS (SELECT node_id, ts, price FROM (
        SELECT *, row_number() OVER (PARTITION BY node_id, ts ORDER BY landed_at, batch_id, payload_id) AS rn
        FROM pts) s WHERE rn = 1),
f AS (SELECT node_id, ts, price, timezone('UTC', ts) AS u,
             avg(price) OVER (PARTITION BY node_id ORDER BY ts ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS ma24,
             avg(price) OVER (PARTITION BY node_id ORDER BY ts ROWS BETWEEN 167 PRECEDING AND CURRENT ROW) AS ma168,
             stddev_samp(price) OVER (PARTITION BY node_id ORDER BY ts ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS sd24
      FROM k)
SELECT node_id, ts AS timestamp, price AS price_eur_mwh, CAST(u AS DATE) AS date, CAST(hour(u) AS INTEGER) AS hour,
       dayname(u) AS weekday, isodow(u) >= 6 AS is_weekend, CAST(month(u) AS INTEGER) AS month,
       CAST(year(u) AS INTEGER) AS year,
       CAST(round_even(CAST(ma24 AS DECIMAL(38,9)), 2) AS DOUBLE) AS price_ma24h,
       CAST(round_even(CAST(ma168 AS DECIMAL(38,9)), 2) AS DOUBLE) AS price_ma7d,
       CAST(round_even(CAST(sd24 AS DECIMAL(38,9)), 2) AS DOUBLE) AS price_std24h,
       price < 0 AS negative_price, hour(u) BETWEEN 8 AND 20 AND isodow(u) <= 5 AS is_peak
FROM f"""

PRICE_HISTORY_STREAM_SQL = (
    "SELECT node_id, timestamp, price_eur_mwh, price_ma24h, price_ma7d, price_std24h FROM ("
    + PRICE_HISTORY_REFRESH_SQL
    + ") h"
)
