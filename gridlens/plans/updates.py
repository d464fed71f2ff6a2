"""Stored tables that take in new landings without being built again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.functions.rounding import denoise, rnd
from gridlens.operators.prices import settle_first_landed, to_euro
from gridlens.operators.profiles import daily_summary
from gridlens.operators.timeseries import reachable_days
from gridlens.plans import sql as S
from gridlens.session import work_folder
from gridlens.sources import feeds as FD
from gridlens.sources import payloads as PL
from gridlens.sources import tables
from gridlens.sources.chunks import read_chunks
from gridlens.sources.sinks import cut_lineage, of_dates, read_stored, write_partitioned, write_table


def update_derived_tables(spark: SparkSession, landed: DataFrame, store: str) -> DataFrame:
    """Bring the hourly prices and daily summaries under ``store`` up to date with newly landed price rows.

    ``store/prices`` keeps the first landed euro price of each node and interval, ``store/hourly`` the hourly
    means with the return on the node's previous hour, ``store/daily_summary`` a row per node and day; all
    are partitioned by date.  An hour is affected if it gains a price or follows one that does.  Only dates
    with affected hours are rewritten.  Returns the affected hours with their values before and after.

    Rows must have landed after those already taken in.  Taking in the same rows again affects nothing.  The
    prices are written last, so a run that was cut off is made good by the next one.
    """
    clean = settle_first_landed(landed, ["currency"]).select(
        "node_id", "timestamp_utc", to_euro("price", "currency").alias("price"), F.to_date("timestamp_utc").alias("date")
    )
    stored = read_stored(spark, f"{store}/prices", clean.schema)
    stored = clean.limit(0) if stored is None else stored.select(clean.columns)
    added = cut_lineage(clean.join(of_dates(stored, clean), ["node_id", "date", "timestamp_utc"], "left_anti").select(clean.columns))

    hour = F.date_trunc("hour", "timestamp_utc").alias("timestamp_h")
    prices = cut_lineage(of_dates(stored, added).unionByName(added))
    gaining = added.select("node_id", "date", hour).distinct()
    means = prices.groupBy("node_id", "date", hour).agg(denoise(F.avg("price")).alias("gained"))
    means = means.join(gaining, ["node_id", "date", "timestamp_h"], "left_semi")

    hourly_schema = "node_id bigint, timestamp_h timestamp, price double, return_pct double, date date"
    hourly = read_stored(spark, f"{store}/hourly", hourly_schema)
    hourly = spark.createDataFrame([], hourly_schema) if hourly is None else hourly
    affected = cut_lineage(_affected_hours(hourly, means))
    new_rows = affected.select("node_id", "timestamp_h", F.col("new_price").alias("price"), F.col("new_return_pct").alias("return_pct"), "date")
    kept = of_dates(hourly, affected).join(affected, ["node_id", "date", "timestamp_h"], "left_anti")
    updated = cut_lineage(kept.select(new_rows.columns).unionByName(new_rows))
    write_partitioned(updated, f"{store}/hourly", ["date"])
    write_partitioned(daily_summary(updated), f"{store}/daily_summary", ["date"])
    write_partitioned(prices, f"{store}/prices", ["date"])
    return affected.select("node_id", "timestamp_h", "old_price", "new_price", "old_return_pct", "new_return_pct")


def _affected_hours(hourly: DataFrame, means: DataFrame) -> DataFrame:
    """Hours with a new mean, and the hour behind each of them in the node's series, with new returns."""
    nodes = means.select("node_id").distinct()
    days = hourly.join(nodes, "node_id", "left_semi").groupBy("node_id", "date").agg(F.count("*").alias("n"))
    days = days.withColumn("changed", F.lit(False)).unionByName(
        means.select("node_id", "date", F.lit(0).cast("bigint").alias("n"), F.lit(True).alias("changed")).distinct()
    )
    # Rows that the update adds aren't counted, which only makes the reach larger.
    reach = reachable_days(days.groupBy("node_id", "date").agg(F.sum("n").alias("n"), F.max("changed").alias("changed")), 1)
    reach = cut_lineage(reach)
    near = of_dates(hourly, reach).join(reach, ["node_id", "date"], "left_semi")
    both = near.join(means, ["node_id", "date", "timestamp_h"], "full").withColumn("new_price", F.coalesce("gained", "price"))
    series = Window.partitionBy("node_id").orderBy("timestamp_h")
    before = F.lag("new_price").over(series)
    change = F.when(F.abs(before) > 1e-9, (F.col("new_price") / before - 1.0) * 100.0)
    follows = F.coalesce(F.lag(F.col("gained").isNotNull()).over(series), F.lit(False))
    found = both.withColumn("new_return_pct", rnd(change, 2)).withColumn("hit", F.col("gained").isNotNull() | follows)
    return found.where("hit").select(
        "node_id", "date", "timestamp_h", F.col("price").alias("old_price"), "new_price",
        F.col("return_pct").alias("old_return_pct"), "new_return_pct",
    )


def derived_tables_update(spark: SparkSession, base_dir: str, since: str = "2025-12-01T00:00:00Z", store: str | None = None) -> DataFrame:
    """Store the hourly prices and daily summaries of the rows landed before ``since``, take in all later ones
    and list the hours that these affect."""
    store = work_folder(spark, "derived-tables", store)
    landed, late = tables.dayahead_prices(spark, base_dir), F.col("landed_at") >= F.lit(since).cast("timestamp")
    update_derived_tables(spark, landed.where(~late), store)
    return update_derived_tables(spark, landed.where(late), store)


DERIVED_TABLES_UPDATE_SQL = """
WITH c AS (SELECT node_id, timestamp_utc, landed_at, CASE WHEN currency = 'TRY' THEN price / 35.0 ELSE price END AS price
           FROM (SELECT *, row_number() OVER (PARTITION BY node_id, timestamp_utc ORDER BY landed_at, batch_id, price) AS rn
                 FROM dayahead_prices WHERE price IS NOT NULL) WHERE rn = 1),
h AS (SELECT node_id, date_trunc('hour', timestamp_utc) AS th, avg(price) AS new_price,
             avg(price) FILTER (WHERE landed_at < '2025-12-01T00:00:00Z') AS old_price,
             bool_or(landed_at >= '2025-12-01T00:00:00Z') AS gains FROM c GROUP BY 1, 2),
o AS (SELECT node_id, th, old_price, lag(old_price) OVER (PARTITION BY node_id ORDER BY th) AS p FROM h WHERE old_price IS NOT NULL),
n AS (SELECT *, lag(new_price) OVER w AS p, lag(gains) OVER w AS follows FROM h WINDOW w AS (PARTITION BY node_id ORDER BY th))
SELECT n.node_id, n.th AS timestamp_h, o.old_price, n.new_price,
       CASE WHEN abs(o.p) > 1e-9 THEN """ + S.rnd("(o.old_price / o.p - 1) * 100", 2) + """ END AS old_return_pct,
       CASE WHEN abs(n.p) > 1e-9 THEN """ + S.rnd("(n.new_price / n.p - 1) * 100", 2) + """ END AS new_return_pct
FROM n LEFT JOIN o USING (node_id, th) WHERE gains OR follows"""


def refresh_series(spark: SparkSession, payloads: DataFrame, store: str, since: str | None = None, newest: int | None = None) -> DataFrame:
    """Add the values of landed pair-series blocks to the long table at ``store`` and log what each series gained.

    Only payloads landed at ``since`` or later are taken in, and of these only the ``newest`` blocks (distinct
    ``covers_from``) of each feed and node, counted over all ``payloads``; blocks are chosen by their metadata,
    so a skipped payload is never parsed.  Stored values stay; among payloads read, the earliest landed value
    wins.  Returns a row per feed and node of ``payloads``.
    """
    key = ["feed", "node_id"]
    series = payloads.where(F.col("feed").isin(*PL.PAIR_FEEDS))
    landed = series.where(F.col("landed_at") >= F.lit(since).cast("timestamp")) if since else series
    read = landed
    if newest:
        blocks = PL.latest_blocks(series, newest).select(*key, "covers_from").distinct()
        read = landed.join(blocks, [*key, "covers_from"], "left_semi")
    points = cut_lineage(PL.pair_points(read, keep_malformed=True).withColumn("date", F.to_date("timestamp")))
    valued = points.where("timestamp is not null and value is not null")
    first = PL.first_landed(valued, [*key, "date", "timestamp"], ["landed_at", "batch_id", "payload_id"], ["value"])
    stored = read_stored(spark, store, first.schema)
    same_dates = first.limit(0) if stored is None else of_dates(stored, first).select(first.columns)
    added = cut_lineage(first.join(same_dates, [*key, "date", "timestamp"], "left_anti").select(first.columns))
    write_partitioned(cut_lineage(of_dates(same_dates, added).unionByName(added)), store, ["date"])

    counts = [
        series.select(*key).distinct(),
        landed.groupBy(*key).agg(F.count("*").alias("landed")),
        read.groupBy(*key).agg(F.count("*").alias("payloads_read")),
        points.groupBy(*key).agg(F.count_if("malformed").alias("bad_payloads")),
        added.groupBy(*key).agg(
            F.count("*").alias("rows_added"), F.min("timestamp").alias("first_added"), F.max("timestamp").alias("last_added")
        ),
        spark.read.schema(first.schema).parquet(store).groupBy(*key).agg(F.count("*").alias("stored_rows")),
    ]
    log = counts[0]
    for part in counts[1:]:
        log = log.join(part, key, "left")
    log = log.fillna(0, ["landed", "payloads_read", "bad_payloads", "rows_added", "stored_rows"])
    return cut_lineage(log.select(
        *key, "payloads_read", (F.col("landed") - F.col("payloads_read")).alias("payloads_skipped"), "bad_payloads",
        "rows_added", "first_added", "last_added", "stored_rows",
    ))


def newest_blocks_refresh(spark: SparkSession, base_dir: str, since: str = "2025-01-10T00:00:00Z", newest: int = 52,
                          store: str | None = None) -> DataFrame:
    """Store the series of all payloads landed before ``since``, then catch up by reading only the newest blocks."""
    store = work_folder(spark, "series", store)
    payloads = tables.landed_payloads(spark, base_dir)
    refresh_series(spark, payloads.where(F.col("landed_at") < F.lit(since).cast("timestamp")), store)
    return refresh_series(spark, payloads, store, since, newest)


NEWEST_BLOCKS_REFRESH_SQL = """
WITH p AS (SELECT feed, node_id, payload, landed_at, batch_id, payload_id, landed_at >= '2025-01-10T00:00:00Z' AS late,
                  json_valid(payload) AS ok, dense_rank() OVER (PARTITION BY feed, node_id ORDER BY covers_from DESC) <= 52 AS newest
           FROM landed_payloads WHERE feed IN ('price_pairs', 'wind_pairs', 'solar_pairs', 'load_pairs')),
v AS (SELECT feed, node_id, late, unnest(CAST(json_extract(payload, '$.series') AS DOUBLE[][])) AS pair
      FROM p WHERE ok AND (newest OR NOT late)),
t AS (SELECT feed, node_id, make_timestamptz(CAST(pair[1] AS BIGINT) * 1000) AS ts, bool_and(late) AS added
      FROM v WHERE pair[1] IS NOT NULL AND pair[2] IS NOT NULL GROUP BY 1, 2, 3),
g AS (SELECT feed, node_id, count(*) FILTER (WHERE added) AS rows_added, min(ts) FILTER (WHERE added) AS first_added,
             max(ts) FILTER (WHERE added) AS last_added, count(*) AS stored_rows FROM t GROUP BY 1, 2),
r AS (SELECT feed, node_id, count(*) FILTER (WHERE late AND newest) AS payloads_read,
             count(*) FILTER (WHERE late AND NOT newest) AS payloads_skipped,
             count(*) FILTER (WHERE late AND newest AND NOT ok) AS bad_payloads FROM p GROUP BY 1, 2)
SELECT feed, node_id, payloads_read, payloads_skipped, bad_payloads, coalesce(rows_added, 0) AS rows_added,
       first_added, last_added, coalesce(stored_rows, 0) AS stored_rows FROM r LEFT JOIN g USING (feed, node_id)"""


def import_realtime_files(spark: SparkSession, generation: str, consumption: str, store: str | None = None) -> DataFrame:
    """One hourly table per node from folders of Parquet files, as quarterly exports of the real-time feeds come.

    A file that can't be read, or lacks a column, costs only itself.  Writes the hourly table to ``store/hourly`` and a row
    per file, with its rows or its error, to ``store/files``.  Hours of one feed alone have nulls for the other.
    """
    store = work_folder(spark, "realtime", store)
    parts = ", ".join(f"{c} double" for c in FD.GENERATION_PARTS)
    made, made_files = read_chunks(spark, generation, f"node_id bigint, date string, {parts}")
    used, used_files = read_chunks(spark, consumption, "node_id bigint, datetime string, consumption_mwh string")
    write_table(made_files.unionByName(used_files), f"{store}/files")
    made = FD.normalize_generation(made).select("node_id", "datetime", *FD.GENERATION_PARTS)
    used = FD.normalize_consumption(used).select("node_id", "datetime", "consumption_mwh")
    hourly = made.join(used, ["node_id", "datetime"], "full")
    write_table(hourly, f"{store}/hourly")
    return spark.read.schema(hourly.schema).parquet(f"{store}/hourly")
