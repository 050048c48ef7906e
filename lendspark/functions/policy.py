"""Score scale and lending policy.

A probability of good payment maps to ``floor(300 + 600 p)``; the score then
falls in the first band whose threshold is at most the score.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

SCORE_MIN = 300
SCORE_MAX = 900


@dataclass(frozen=True)
class Band:
    threshold: int
    risk_level: str
    risk_emoji: str
    montant_max_xof: int
    duree_max_mois: int
    decision: str


# Default policy, best band first: threshold, level, emoji, max amount (XOF),
# max duration (months), decision.  Scores below the last threshold, including
# 0 and negative scores, fall in the last band.
DEFAULT_POLICY = (
    Band(700, "faible", "🟢", 500000, 12, "APPROUVÉ"),
    Band(550, "modéré", "🟡", 200000, 6, "RÉVISION MANUELLE"),
    Band(400, "élevé", "🟠", 75000, 3, "RÉVISION MANUELLE"),
    Band(0, "très élevé", "🔴", 0, 0, "REFUSÉ"),
)

BAND_FIELDS = ("risk_level", "risk_emoji", "montant_max_xof", "duree_max_mois", "decision")


def probability_to_score(proba: Column) -> Column:
    """``floor(300 + 600 * p)`` on the unrounded probability; NULL for NULL or NaN."""
    p = F.when(~F.isnan(proba), proba)
    return F.floor(F.lit(float(SCORE_MIN)) + F.lit(float(SCORE_MAX - SCORE_MIN)) * p).cast("int")


def _band_struct(band: Band) -> Column:
    return F.struct(
        F.lit(band.risk_level).alias("risk_level"),
        F.lit(band.risk_emoji).alias("risk_emoji"),
        F.lit(band.montant_max_xof).cast("int").alias("montant_max_xof"),
        F.lit(band.duree_max_mois).cast("int").alias("duree_max_mois"),
        F.lit(band.decision).alias("decision"),
    )


def risk_band(score: Column, policy=DEFAULT_POLICY) -> Column:
    """Struct of the band fields for a score: first band with threshold <= score.

    The last band also takes every score below its threshold and NULL scores.
    """
    bands = list(policy)
    expr = _band_struct(bands[-1])
    for band in reversed(bands[:-1]):
        expr = F.when(score >= F.lit(band.threshold), _band_struct(band)).otherwise(expr)
    return expr


def with_risk_band(df, score_col: str = "score", policy=DEFAULT_POLICY):
    """Add the five band columns computed from ``score_col``."""
    band = risk_band(F.col(score_col), policy)
    return df.select("*", *[band[f].alias(f) for f in BAND_FIELDS])
