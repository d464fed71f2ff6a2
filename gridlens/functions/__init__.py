"""Column expressions shared by the jobs."""

from gridlens.functions.rounding import denoise, pct, rnd, safe_corr
from gridlens.functions.calendar import (
    calendar_columns,
    is_peak,
    local_wall_clock,
    month_abbrev,
    season_of_month,
    weekday_monday0,
)
from gridlens.functions.codes import (
    PSR_SOURCE_NAMES,
    RENEWABLE_CODES,
    is_renewable,
    source_name,
)

__all__ = [
    "rnd",
    "denoise",
    "safe_corr",
    "pct",
    "calendar_columns",
    "is_peak",
    "local_wall_clock",
    "month_abbrev",
    "season_of_month",
    "weekday_monday0",
    "PSR_SOURCE_NAMES",
    "RENEWABLE_CODES",
    "is_renewable",
    "source_name",
]
