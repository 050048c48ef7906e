"""Decision-log views of the dashboard: bands, gauges, histories and sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendspark.functions.policy import SCORE_MAX, SCORE_MIN, risk_band

HISTORY_SIZE = 8
SHORT_ID_LENGTH = 16
APPROVED, REFUSED = "APPROUVÉ", "REFUSÉ"
# Gauge colour of each band, best first, by score threshold.
BAND_COLOURS = ((700, "green"), (550, "yellow"), (400, "orange"))
LOWEST_COLOUR = "red"


def risk_decision(log: DataFrame) -> DataFrame:
    """Band fields of each logged score and whether they match what was logged."""
    band = risk_band(F.col("score"))
    out = log.select("event_id", "score", *[band[f].alias(f) for f in
                                             ("risk_level", "risk_emoji", "montant_max_xof", "duree_max_mois", "decision")],
                     F.col("risk_level").alias("_l"), F.col("risk_emoji").alias("_e"), F.col("decision").alias("_d"))
    match = (F.col("risk_level") == F.col("_l")) & (F.col("risk_emoji") == F.col("_e")) & (F.col("decision") == F.col("_d"))
    return out.withColumn("matches_log", F.coalesce(match, F.lit(False))).drop("_l", "_e", "_d")


def decision_report(log: DataFrame) -> DataFrame:
    """Gauge position, band colour, decision class and loan limit in thousands."""
    gauge = ((F.col("score") - F.lit(SCORE_MIN)).cast("double") / F.lit(float(SCORE_MAX - SCORE_MIN)) * F.lit(100.0)).cast("int")
    colour = F.lit(LOWEST_COLOUR)
    for threshold, name in reversed(BAND_COLOURS):
        colour = F.when(F.col("score") >= threshold, F.lit(name)).otherwise(colour)
    cls = (F.when(F.col("decision").contains("APPROUVÉ"), F.lit("approved"))
           .when(F.col("decision").contains("RÉVISION"), F.lit("review")).otherwise(F.lit("refused")))
    limit = F.floor(risk_band(F.col("score"))["montant_max_xof"] / F.lit(1000)).cast("int")
    return log.select("event_id", gauge.alias("gauge_pct"), colour.alias("colour"), cls.alias("decision_class"),
                      limit.alias("limit_k"))


def recent_decisions(log: DataFrame, size: int = HISTORY_SIZE) -> DataFrame:
    """Per session, the ``size`` most recent decisions, newest first.

    ``row_number() <= k`` over a session window is planned with a partial
    per-partition top-k before the shuffle, so a busy kiosk session sends at
    most ``k`` rows per map task.
    """
    w = Window.partitionBy("session_id").orderBy(F.col("seq").desc())
    ranked = log.withColumn("pos", F.row_number().over(w)).where(F.col("pos") <= size)
    return ranked.select("session_id", "pos", F.substring("request_id", 1, SHORT_ID_LENGTH).alias("short_id"),
                         "score", "risk_level", "decision", "risk_emoji")


def session_activity_summary(log: DataFrame) -> DataFrame:
    """Per session: events, distinct requests, approvals, refusals, first and last time."""
    agg = log.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("request_id").alias("requests"),
        F.count_if(F.col("decision") == APPROVED).alias("approved"),
        F.count_if(F.col("decision") == REFUSED).alias("refused"),
        F.min("logged_at").alias("first_at"),
        F.max("logged_at").alias("last_at"),
    )
    return agg.withColumn("approval_rate", F.col("approved") / F.col("events"))
