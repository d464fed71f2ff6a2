"""Production-type (PSR) codes of the European transparency feeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Names of the production-type codes, as published by the transparency platform.
PSR_SOURCE_NAMES: dict[str, str] = {
    "B01": "Biomass",
    "B02": "Fossil Brown Coal/Lignite",
    "B03": "Fossil Coal-derived Gas",
    "B04": "Fossil Gas",
    "B05": "Fossil Hard Coal",
    "B06": "Fossil Oil",
    "B09": "Geothermal",
    "B10": "Hydro Pumped Storage",
    "B11": "Hydro Run-of-river",
    "B12": "Hydro Water Reservoir",
    "B14": "Nuclear",
    "B15": "Other Renewable",
    "B16": "Solar",
    "B17": "Waste",
    "B18": "Wind Offshore",
    "B19": "Wind Onshore",
    "B20": "Other",
}

# Codes counted as renewable; pumped storage is included and waste is not.
RENEWABLE_CODES: tuple[str, ...] = ("B01", "B09", "B10", "B11", "B12", "B15", "B16", "B18", "B19")

UNKNOWN = "Unknown"


def _map_literal(mapping: dict[str, str]) -> Column:
    pairs = []
    for key, value in mapping.items():
        pairs += [F.lit(key), F.lit(value)]
    return F.create_map(*pairs)


def source_name(code: Column | str) -> Column:
    """Readable source name; unknown codes pass through, a null code is ``Unknown``."""
    c = F.col(code) if isinstance(code, str) else code
    return F.coalesce(F.try_element_at(_map_literal(PSR_SOURCE_NAMES), c), c, F.lit(UNKNOWN))


def is_renewable(code: Column | str, renewable: tuple[str, ...] = RENEWABLE_CODES) -> Column:
    """True for the renewable codes, false for every other code, ``Unknown`` included."""
    c = F.col(code) if isinstance(code, str) else code
    return F.coalesce(c.isin(*renewable), F.lit(False))
