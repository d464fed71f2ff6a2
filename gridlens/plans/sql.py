"""Building blocks for the DuckDB statements that state what the jobs return.

Each job module keeps its DuckDB statement as a top-level constant next to the job;
these fragments keep the shared cleaning rules written once.  Views are named after the
landed tables.
"""

from __future__ import annotations


def rnd(expr: str, digits: int) -> str:
    """Half-to-even rounding on the value fixed to 9 decimals, as ``gridlens.functions.rnd``."""
    return f"CAST(round_even(CAST(({expr}) AS DECIMAL(38,9)), {digits}) AS DOUBLE)"


def denoise(expr: str) -> str:
    """Snap to 9 decimals, as ``gridlens.functions.denoise``."""
    return f"(round_even(({expr}) * 1e9, 0) / 1e9)"


def utc(expr: str) -> str:
    """UTC wall clock of an instant column."""
    return f"timezone('UTC', {expr})"


def instant(expr: str) -> str:
    """Instant of a UTC wall clock."""
    return f"timezone('UTC', {expr})"


def pct(part: str, whole: str) -> str:
    return f"(CASE WHEN ({whole}) = 0 THEN NULL ELSE ({part})::DOUBLE / ({whole})::DOUBLE * 100.0 END)"


# First-landed clean prices: nulls dropped, per node and interval the earliest landed_at,
# then lowest batch_id, then lowest price.
CLEAN_PRICES = """
clean AS (
  SELECT node_id, zone, timestamp_utc, price, currency, unit, resolution, batch_id, landed_at
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY node_id, timestamp_utc ORDER BY landed_at, batch_id, price) AS rn
    FROM dayahead_prices WHERE price IS NOT NULL) s
  WHERE rn = 1)"""

# Hourly node prices in the landed currency (th is the UTC wall clock of the hour).
HOURLY_PRICES = CLEAN_PRICES + """,
hourly AS (
  SELECT node_id, any_value(zone) AS zone,
         date_trunc('hour', timezone('UTC', timestamp_utc)) AS th,
         (round_even(avg(price) * 1e9, 0) / 1e9) AS price, count(*) AS intervals
  FROM clean GROUP BY node_id, date_trunc('hour', timezone('UTC', timestamp_utc)))"""

# Hourly node prices in euro, lira converted row by row at 35.
HOURLY_EURO_PRICES = CLEAN_PRICES + """,
hourly AS (
  SELECT node_id, date_trunc('hour', timezone('UTC', timestamp_utc)) AS th,
         (round_even(avg(CASE WHEN currency = 'TRY' THEN price / 35.0 ELSE price END) * 1e9, 0) / 1e9) AS price
  FROM clean GROUP BY node_id, date_trunc('hour', timezone('UTC', timestamp_utc)))"""

# Turkish-zone clean prices on the local wall clock (UTC + 3).
TR_LOCAL_PRICES = CLEAN_PRICES + """,
tr AS (
  SELECT node_id, zone, timezone('UTC', timestamp_utc) + INTERVAL 3 HOUR AS dt, price
  FROM clean WHERE zone = 'TR')"""

# Hourly zone prices for the five cross-border zones on the hours all five share.
ALIGNED_ZONES = CLEAN_PRICES + """,
zone_hourly AS (
  SELECT zone, date_trunc('hour', timezone('UTC', timestamp_utc)) AS th,
         (round_even(avg(price) * 1e9, 0) / 1e9) AS price
  FROM clean WHERE zone IN ('DE_LU', 'FR', 'NL', 'NO2', 'PL') GROUP BY 1, 2),
aligned AS (
  SELECT zone, th, price FROM zone_hourly
  WHERE th IN (SELECT th FROM zone_hourly GROUP BY th HAVING count(DISTINCT zone) = 5)),
spreads AS (
  SELECT a.th, a.zone, (round_even((a.price - b.price) * 1e9, 0) / 1e9) AS spread
  FROM aligned a JOIN aligned b ON a.th = b.th AND b.zone = 'DE_LU'
  WHERE a.zone <> 'DE_LU')"""
