"""Parsers for landed feed payloads (JSON and XML text in ``landed_payloads.payload``).

Each feed is parsed with a declared schema by ``from_json`` / ``from_xml``.  A document that is
not well formed (for example cut off in transit, or empty) yields no rows and is reported by
:func:`malformed_payloads` instead, so every payload is either ingested or quarantined, never
both.  Nested arrays are flattened with ``explode``/``inline``; everything stays in the JVM.

Landings repeat: blocks are re-published with revisions and about 1% of payloads land
twice.  Each ingest keeps, per key, the value of the earliest landed payload, as one
``min(struct(...))`` aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.functions.codes import UNKNOWN, is_renewable, source_name
from gridlens.functions.rounding import rnd

CORRUPT = "_corrupt_record"
PAIR_FEEDS = ("price_pairs", "wind_pairs", "solar_pairs", "load_pairs")

PAIR_SCHEMA = f"struct<series: array<array<string>>, {CORRUPT}: string>"
PRICE_XML_SCHEMA = (
    "struct<TimeSeries: array<struct<`currency_Unit.name`: string, `price_Measure_Unit.name`: string, "
    "Period: array<struct<timeInterval: struct<start: string, end: string>, resolution: string, "
    "Point: array<struct<position: bigint, `price.amount`: string>>>>>>, "
    f"{CORRUPT}: string>"
)
GENERATION_XML_SCHEMA = (
    "struct<TimeSeries: array<struct<psrType: string, MktPSRType: struct<psrType: string>, "
    "Period: array<struct<timeInterval: struct<start: string, end: string>, resolution: string, "
    "Point: array<struct<position: bigint, quantity: string>>>>>>, "
    f"{CORRUPT}: string>"
)
PRICE_RECORDS_SCHEMA = f"struct<body: struct<ptfSmfList: array<struct<date: string, ptf: string>>>, {CORRUPT}: string>"
WEATHER_SCHEMA = (
    "struct<timezone: string, hourly: struct<time: array<string>, temperature_2m: array<string>, "
    "cloudcover: array<string>, windspeed_10m: array<string>, shortwave_radiation: array<string>>, "
    f"{CORRUPT}: string>"
)
FEED_SCHEMAS = {
    "price_pairs": ("json", PAIR_SCHEMA),
    "wind_pairs": ("json", PAIR_SCHEMA),
    "solar_pairs": ("json", PAIR_SCHEMA),
    "load_pairs": ("json", PAIR_SCHEMA),
    "price_xml": ("xml", PRICE_XML_SCHEMA),
    "generation_xml": ("xml", GENERATION_XML_SCHEMA),
    "price_records": ("json", PRICE_RECORDS_SCHEMA),
    "weather_hourly": ("json", WEATHER_SCHEMA),
}
# Generic well-formedness check for feeds without a declared schema.
GENERIC_JSON_SCHEMA = f"struct<{CORRUPT}: string>"
GENERIC_XML_SCHEMA = f"struct<{CORRUPT}: string>"

_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}
META = ["payload_id", "feed", "zone", "node_id", "batch_id", "landed_at"]


def parse(payload: Column, fmt: str, schema: str) -> Column:
    """The parsed document, or null when the payload isn't one whole well-formed document.

    Values are read as text and cast later, so that a value of another type costs that value
    alone.  A JSON payload is read as the only element of a list, which text behind it would break.
    """
    if fmt == "xml":
        doc = F.from_xml(payload, schema, _OPTIONS)
        return F.when((F.trim(payload) != "") & doc[CORRUPT].isNull(), doc)
    listed = F.from_json(F.concat(F.lit("["), payload, F.lit("]")), f"array<{schema}>")
    return F.when((F.size(listed) == 1), listed[0])


def parsed(payloads: DataFrame, feeds: tuple[str, ...] | list[str], fmt: str, schema: str, extra: dict | None = None) -> DataFrame:
    """Payloads of ``feeds`` with their document in column ``doc``, null if malformed, and ``extra`` columns.

    The first explode over the document should be an outer one followed by a null filter: the
    filter Spark infers from a plain explode would parse every document a second time.
    """
    meta = [F.col(c) for c in META if c in payloads.columns]
    more = [c.alias(name) for name, c in (extra or {}).items()]
    return payloads.where(F.col("feed").isin(*feeds)).select(*meta, parse(F.col("payload"), fmt, schema).alias("doc"), *more)


def is_malformed(feed: Column, payload: Column) -> Column:
    """True when the payload isn't a document that its feed's ingest job reads.

    Feeds ending in ``_xml`` are XML, all others JSON.
    """
    expr = F.when(F.lit(False), F.lit(True))
    for name, (fmt, schema) in FEED_SCHEMAS.items():
        expr = expr.when(feed == name, parse(payload, fmt, schema).isNull())
    expr = expr.when(feed.endswith("_xml"), parse(payload, "xml", GENERIC_XML_SCHEMA).isNull())
    return expr.otherwise(parse(payload, "json", GENERIC_JSON_SCHEMA).isNull())


def malformed_payloads(payloads: DataFrame) -> DataFrame:
    """Landed payloads that cannot be parsed in their feed's format, for quarantine."""
    return payloads.where(is_malformed(F.col("feed"), F.col("payload"))).select(
        "payload_id", "feed", "node_id", "batch_id", "landed_at"
    )


def first_landed(points: DataFrame, key: list[str], order: list[str], values: list[str]) -> DataFrame:
    """Per ``key`` keep the row whose ``order`` columns are smallest (first landed)."""
    winner = F.min(F.struct(*order, *[v for v in values if v not in order])).alias("w")
    return points.groupBy(*key).agg(winner).select(*key, *[F.col(f"w.{v}").alias(v) for v in values])


# --- pair series -------------------------------------------------------------------------
def pair_points(payloads: DataFrame, feeds=PAIR_FEEDS, keep_malformed: bool = False) -> DataFrame:
    """Every ``[epoch_ms, value]`` pair of the well-formed pair-series payloads.

    Columns: feed, node_id, payload_id, batch_id, landed_at, timestamp, value (may be null).  With
    ``keep_malformed`` each payload that can't be parsed gives one row without timestamp, marked in ``malformed``.
    """
    p = parsed(payloads, tuple(feeds), "json", PAIR_SCHEMA)
    meta = ["feed", "node_id", "payload_id", "batch_id", "landed_at"] + (["malformed"] if keep_malformed else [])
    p = p.withColumn("malformed", F.col("doc").isNull()) if keep_malformed else p
    pts = p.select(*meta, F.explode_outer("doc.series").alias("pair"))
    instant = F.get("pair", F.lit(0)).try_cast("double").cast("bigint")
    pts = pts.where(instant.isNotNull() | F.col("malformed") if keep_malformed else instant.isNotNull())
    return pts.select(
        *meta,
        F.timestamp_millis(instant).alias("timestamp"),
        F.get("pair", F.lit(1)).try_cast("double").alias("value"),
    )


def ingest_pair_series(payloads: DataFrame, feeds=PAIR_FEEDS, keep_nulls: bool = False, digits: int | None = 2) -> DataFrame:
    """One value per (feed, node_id, instant), from the earliest landed payload
    (landed_at, then batch_id, then payload_id).

    By default null pairs are dropped before the choice and values rounded to 2 dp; with
    ``keep_nulls`` the earliest payload wins even where its value is null.
    """
    pts = pair_points(payloads, feeds)
    if not keep_nulls:
        pts = pts.where(F.col("value").isNotNull())
    if digits is not None:
        pts = pts.withColumn("value", rnd("value", digits))
    return first_landed(
        pts, ["feed", "node_id", "timestamp"], ["landed_at", "batch_id", "payload_id"], ["landed_at", "batch_id", "payload_id", "value"]
    ).select("feed", "node_id", "timestamp", "value")


def latest_blocks(payloads: DataFrame, n: int = 90) -> DataFrame:
    """Payloads of the ``n`` newest blocks of each feed and node (a block is one
    ``covers_from``); repeated landings of a kept block are all kept.

    The blocks are ranked after collapsing repeated landings (one row per block), so the
    ranking window holds one row per block however often a block lands; the payloads are
    then matched to the kept blocks by an equi-join.  Only metadata columns are read.
    """
    from pyspark.sql import Window

    meta = payloads.select("payload_id", "feed", "node_id", "covers_from")
    blocks = meta.groupBy("feed", "node_id", "covers_from").agg(F.count(F.lit(1)).alias("_landings"))
    w = Window.partitionBy("feed", "node_id").orderBy(F.col("covers_from").desc())
    ranked = blocks.select("feed", "node_id", "covers_from", F.row_number().over(w).cast("int").alias("block_rank"))
    kept = ranked.where(F.col("block_rank") <= n)
    return meta.join(kept, ["feed", "node_id", "covers_from"]).select(
        "payload_id", "feed", "node_id", "covers_from", "block_rank"
    )


# --- price documents ----------------------------------------------------------------------
def _step_minutes(resolution: Column, missing: int) -> Column:
    return F.when(resolution.isNull(), F.lit(missing)).when(resolution == "PT60M", F.lit(60)).otherwise(F.lit(15))


def _start(text: Column) -> Column:
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mmX"))


def price_points(payloads: DataFrame) -> DataFrame:
    """Points of the well-formed ``price_xml`` documents with their UTC interval start.

    Currency defaults to EUR and unit to MWH; a missing resolution means 60 minutes;
    periods without a start and points without a price are skipped.
    """
    p = parsed(payloads, ("price_xml",), "xml", PRICE_XML_SCHEMA)
    ts = p.select("payload_id", "zone", "node_id", "batch_id", "landed_at", F.explode_outer("doc.TimeSeries").alias("s"))
    ts = ts.where(F.col("s").isNotNull())
    per = ts.select(
        "payload_id", "zone", "node_id", "batch_id", "landed_at",
        F.coalesce(F.col("s.`currency_Unit.name`"), F.lit("EUR")).alias("currency"),
        F.coalesce(F.col("s.`price_Measure_Unit.name`"), F.lit("MWH")).alias("unit"),
        F.explode("s.Period").alias("p"),
    )
    per = per.select(
        "*",
        _start(F.col("p.timeInterval.start")).alias("start"),
        _step_minutes(F.col("p.resolution"), 60).alias("step"),
    ).where(F.col("start").isNotNull())
    pts = per.select(
        "payload_id", "zone", "node_id", "batch_id", "landed_at", "currency", "unit", "start", "step",
        F.explode("p.Point").alias("pt"),
    ).withColumn("amount", F.col("pt.`price.amount`").try_cast("double"))
    pts = pts.where("amount is not null")
    position = F.coalesce(F.col("pt.position"), F.lit(1))
    return pts.select(
        "payload_id", "zone", "node_id", "batch_id", "landed_at", "currency", "unit",
        F.timestamp_add("MINUTE", (position - 1) * F.col("step"), F.col("start")).alias("timestamp_utc"),
        rnd("amount", 2).alias("price_eur_mwh"),
    )


def ingest_price_documents(payloads: DataFrame) -> DataFrame:
    """Long price table from the price documents: per (node_id, timestamp_utc) the point
    of the earliest landed payload, then lowest payload_id (then lowest price)."""
    pts = price_points(payloads)
    return first_landed(
        pts,
        ["node_id", "timestamp_utc"],
        ["landed_at", "payload_id", "price_eur_mwh"],
        ["zone", "price_eur_mwh", "currency", "unit"],
    ).select("node_id", "zone", "timestamp_utc", "price_eur_mwh", "currency", "unit")


# --- generation documents -------------------------------------------------------------------
def generation_points(payloads: DataFrame) -> DataFrame:
    """Points of the well-formed ``generation_xml`` documents.

    The production type is the first ``psrType`` element of the series, at any depth, else ``Unknown``; a missing or non-hourly resolution means 15 minutes.
    """
    series = F.split("payload", r"<TimeSeries[\s>]")
    first_type = F.transform(series, lambda x: F.nullif(F.trim(F.regexp_extract(x, r"<psrType(?:\s[^>]*)?>([^<]*)<", 1)), F.lit("")))
    p = parsed(payloads, ("generation_xml",), "xml", GENERATION_XML_SCHEMA, {"types": first_type})
    ts = p.select("payload_id", "node_id", "landed_at", "types", F.posexplode_outer("doc.TimeSeries").alias("at", "s"))
    ts = ts.where(F.col("s").isNotNull())
    per = ts.select(
        "payload_id", "node_id", "landed_at",
        F.coalesce(F.get("types", F.col("at") + 1), F.lit(UNKNOWN)).alias("psr_type"),
        F.explode("s.Period").alias("p"),
    )
    per = per.select(
        "*",
        _start(F.col("p.timeInterval.start")).alias("start"),
        _step_minutes(F.col("p.resolution"), 15).alias("step"),
    ).where(F.col("start").isNotNull())
    pts = per.select("payload_id", "node_id", "landed_at", "psr_type", "start", "step", F.explode("p.Point").alias("pt"))
    quantity = F.col("pt.quantity").try_cast("double")
    pts = pts.where(quantity.isNotNull())
    position = F.coalesce(F.col("pt.position"), F.lit(1))
    return pts.select(
        "payload_id", "node_id", "landed_at", "psr_type",
        F.timestamp_add("MINUTE", (position - 1) * F.col("step"), F.col("start")).alias("timestamp_utc"),
        quantity.alias("mw"),
    )


def ingest_generation_documents(payloads: DataFrame) -> DataFrame:
    """Long generation readings per node, timestamp and production type, with source name
    and renewable flag; the earliest landed payload wins each key."""
    pts = generation_points(payloads)
    kept = first_landed(
        pts,
        ["node_id", "timestamp_utc", "psr_type"],
        ["landed_at", "payload_id", "mw"],
        ["mw"],
    )
    return kept.select(
        "node_id", "timestamp_utc", "psr_type", source_name("psr_type").alias("source"), "mw",
        is_renewable("psr_type").alias("is_renewable"),
    )


# --- Turkish price records and weather ----------------------------------------------------
def ingest_price_records(payloads: DataFrame, fx: float = 35.0) -> DataFrame:
    """UTC hourly euro prices from the lira price records (``body.ptfSmfList``).

    Dates carry their +03:00 offset and become instants; records with an empty or
    unparsable date or a null price are skipped.  ``currency`` stays the source currency.
    """
    p = parsed(payloads, ("price_records",), "json", PRICE_RECORDS_SCHEMA)
    recs = p.select("payload_id", "node_id", "landed_at", F.explode_outer("doc.body.ptfSmfList").alias("r"))
    recs = recs.where(F.col("r").isNotNull())
    recs = recs.select(
        "payload_id", "node_id", "landed_at",
        F.try_to_timestamp(F.col("r.date")).alias("timestamp_utc"),
        F.col("r.ptf").try_cast("double").alias("ptf"),
    ).where(F.col("timestamp_utc").isNotNull() & F.col("ptf").isNotNull())
    kept = first_landed(recs, ["node_id", "timestamp_utc"], ["landed_at", "payload_id", "ptf"], ["ptf"])
    return kept.select(
        "node_id", "timestamp_utc", rnd(F.col("ptf") / F.lit(fx), 2).alias("price_eur_mwh"),
        F.lit("TRY").alias("currency"), F.lit("MWH").alias("unit"),
    )


WEATHER_FIELDS = ("temperature_2m", "cloudcover", "windspeed_10m", "shortwave_radiation")


def ingest_weather_arrays(payloads: DataFrame) -> DataFrame:
    """One row per node and local hour from the parallel ``hourly`` arrays.

    Element k of every array belongs together (``arrays_zip``); the time is the payload's
    local wall clock, kept without zone.  The earliest landed payload wins each hour.
    """
    p = parsed(payloads, ("weather_hourly",), "json", WEATHER_SCHEMA)
    # A missing array counts as empty, so that the others keep their rows.
    none = F.array().cast("array<string>")
    z = F.arrays_zip(*[F.coalesce(f"doc.hourly.{c}", none).alias(c) for c in ("time",) + WEATHER_FIELDS])
    rows = p.select("payload_id", "node_id", "landed_at", F.inline_outer(z))
    rows = rows.select(
        "payload_id", "node_id", "landed_at",
        F.col("time").try_cast("timestamp_ntz").alias("datetime"),
        *[F.col(c).try_cast("double").alias(c) for c in WEATHER_FIELDS],
    ).where(F.col("datetime").isNotNull())
    kept = first_landed(rows, ["node_id", "datetime"], ["landed_at", "payload_id"], list(WEATHER_FIELDS))
    return kept.select(
        "node_id", "datetime", F.hour("datetime").cast("int").alias("hour"),
        F.month("datetime").cast("int").alias("month"), *WEATHER_FIELDS,
    )
