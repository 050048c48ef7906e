"""Decision-log jobs of the dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendspark.operators import dashboard as D
from lendspark.plans._common import load


def risk_decision(spark: SparkSession, root: str) -> DataFrame:
    """Band, limits and decision of each logged score."""
    return D.risk_decision(load(spark, root, "decision_log"))


def decision_report(spark: SparkSession, root: str) -> DataFrame:
    """Gauge, colour, decision class and loan limit per logged decision."""
    return D.decision_report(load(spark, root, "decision_log"))


def recent_decisions(spark: SparkSession, root: str) -> DataFrame:
    """Eight most recent decisions per dashboard session."""
    return D.recent_decisions(load(spark, root, "decision_log"))


def session_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-session decision activity."""
    return D.session_activity_summary(load(spark, root, "decision_log"))
