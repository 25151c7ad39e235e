"""Indicator taxonomy and column roles of a financial-development panel.

Indicator codes carry their role in their first two letters: the dimension
(a access, d depth, e efficiency, s stability, o other) and the sector
(i institutions, m markets).  Composite indices exist for the four scored
dimensions crossed with the two sectors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, FloatType

# Dimension letter -> dimension name.
DIMENSIONS = {"a": "access", "d": "depth", "e": "efficiency", "s": "stability", "o": "other"}

# Sector letter -> sector name.
SECTORS = {"i": "institutions", "m": "markets"}

# Two-letter indicator prefixes, in taxonomy order.
INDICATOR_PREFIXES = ("ai", "am", "di", "dm", "ei", "em", "si", "sm", "oi", "om")

# Number of indicator codes the taxonomy declares per dimension
# (institutions plus markets): access 36+3, depth 14+16, efficiency 10+1,
# stability 7+1, other 22+2.
DECLARED_PER_DIMENSION = {"access": 39, "depth": 30, "efficiency": 11, "stability": 8, "other": 24}

# The four scored dimensions, in index-column order.
SCORED_DIMENSIONS = ("access", "depth", "efficiency", "stability")

# The eight component index columns, in table order.
COMPONENT_INDICES = (
    "access_institutions_index",
    "access_markets_index",
    "depth_institutions_index",
    "depth_markets_index",
    "efficiency_institutions_index",
    "efficiency_markets_index",
    "stability_institutions_index",
    "stability_markets_index",
)

OVERALL_INDEX = "overall_financial_development_index"

# The component indices followed by the overall index.
ALL_INDICES = COMPONENT_INDICES + (OVERALL_INDEX,)

# Raw sheet header -> standard fact-table name.
STANDARD_NAMES = {"iso3": "country_code", "country": "country_name", "income": "income_group"}

KEY_COLUMNS = ("country_code", "year")
GROUP_COLUMNS = ("country_name", "region", "income_group")


def index_prefix(index_column: str) -> str:
    """Two-letter indicator prefix feeding a component index column."""
    dimension, sector, _ = index_column.split("_")
    return dimension[0] + sector[0]


def is_indicator(name: str) -> bool:
    return name.lower()[:2] in INDICATOR_PREFIXES and len(name) > 2


def indicator_columns(df: DataFrame, prefixes: tuple[str, ...] = INDICATOR_PREFIXES) -> list[str]:
    """Indicator columns of ``df`` in table order, optionally limited to some prefixes."""
    return [c for c in df.columns if is_indicator(c) and c.lower()[:2] in prefixes]


def floating_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))]


def dimension_of(code: str) -> str:
    return DIMENSIONS[code[0].lower()]


def sector_of(code: str) -> str:
    return SECTORS[code[1].lower()]
