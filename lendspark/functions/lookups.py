"""Region and operator lookups used by the client features.

Matching is exact (code point for code point); any other value, including
NULL, maps to the default of 1.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Urbanisation tier of each known region (3 = capital, 0 = most rural).
REGION_TIERS = {
    "Dakar": 3,
    "Thiès": 2,
    "Saint-Louis": 2,
    "Kaolack": 1,
    "Ziguinchor": 1,
    "Diourbel": 1,
    "Tambacounda": 0,
    "Kolda": 0,
}

# Score of each known mobile operator.
OPERATOR_SCORES = {"Wave": 3, "Orange": 2, "Free": 1, "Expresso": 0}

DEFAULT_TIER = 1
DEFAULT_OPERATOR_SCORE = 1


def _lookup(col: Column, table: dict, default: int) -> Column:
    mapping = F.create_map(*[F.lit(x) for x in chain.from_iterable(table.items())])
    return F.coalesce(F.try_element_at(mapping, col), F.lit(default)).cast("int")


def region_tier(region: Column, tiers: dict | None = None, default: int = DEFAULT_TIER) -> Column:
    """Urbanisation tier 0-3 of a region name; unknown or NULL gives ``default``."""
    return _lookup(region, tiers or REGION_TIERS, default)


def operator_score(operator: Column, scores: dict | None = None, default: int = DEFAULT_OPERATOR_SCORE) -> Column:
    """Score 0-3 of a mobile operator; unknown or NULL gives ``default``."""
    return _lookup(operator, scores or OPERATOR_SCORES, default)
