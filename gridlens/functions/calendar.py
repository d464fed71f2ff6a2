"""Calendar columns derived from UTC instants or local wall clocks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def weekday_monday0(ts: Column | str) -> Column:
    """Day of week with Monday = 0 ... Sunday = 6."""
    return F.weekday(_c(ts)).cast("int")


def calendar_columns(ts: Column | str) -> dict[str, Column]:
    """date, hour, weekday name, month, year, Monday-0 day of week and weekend flag.

    Evaluated in the session time zone, which gridlens pins to UTC; pass a wall-clock
    column (``timestamp_ntz``) to get local calendar parts instead.
    """
    t = _c(ts)
    dow = weekday_monday0(t)
    return {
        "date": F.to_date(t),
        "hour": F.hour(t).cast("int"),
        "weekday": F.date_format(t, "EEEE"),
        "month": F.month(t).cast("int"),
        "year": F.year(t).cast("int"),
        "dayofweek": dow,
        "is_weekend": dow >= 5,
    }


def is_peak(hour: Column | str, is_weekend: Column | str, first: int = 8, last: int = 20) -> Column:
    """Peak hours: ``first``..``last`` inclusive on Monday to Friday."""
    return _c(hour).between(first, last) & ~_c(is_weekend)


def local_wall_clock(ts: Column | str, offset_hours: int) -> Column:
    """UTC instant shifted by a fixed offset, as a zone-less wall clock (``timestamp_ntz``).

    The Turkish zone has kept UTC+3 all year since 2016, so a fixed offset is exact there.
    """
    shifted = _c(ts) + F.expr(f"INTERVAL {offset_hours} HOURS")
    # With the session pinned to UTC the cast keeps the UTC wall clock of the shifted instant.
    return shifted.cast("timestamp_ntz")


def month_abbrev(month: Column | str) -> Column:
    """English three-letter month name from a month number."""
    return F.date_format(F.make_date(F.lit(2000), _c(month), F.lit(1)), "MMM")


# Seasons by month number: December to February winter, March to May spring,
# June to August summer, September to November autumn.
SEASONS = ("winter", "spring", "summer", "autumn")


def season_of_month(month: Column | str) -> Column:
    """Meteorological season label for a month number."""
    m = _c(month)
    return (
        F.when(m.isin(12, 1, 2), "winter")
        .when(m.isin(3, 4, 5), "spring")
        .when(m.isin(6, 7, 8), "summer")
        .when(m.isin(9, 10, 11), "autumn")
    )
