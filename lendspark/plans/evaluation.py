"""Model-quality jobs over stored model outputs and repayment labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendspark.operators import calibration as CAL
from lendspark.operators import evaluation as E
from lendspark.operators import factors as FA
from lendspark.operators import outcomes as O
from lendspark.plans._common import load

PREVIOUS_VERSION = "gbt-2024.05"
NEWEST_VERSION = "gbt-2024.06-cal"


def _ev(spark, root):
    return E.evaluation_rows(load(spark, root, "model_scores"), load(spark, root, "borrowers"))


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Exact ROC AUC per model version."""
    return E.roc_auc(_ev(spark, root))


def brier_score(spark: SparkSession, root: str) -> DataFrame:
    """Brier score per model version."""
    return E.brier_score(_ev(spark, root))


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts at 0.5 per model version."""
    return E.confusion_matrix(_ev(spark, root))


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-class precision, recall, F1 and support per model version."""
    return E.classification_report(E.confusion_matrix(_ev(spark, root)))


def metrics_record(spark: SparkSession, root: str) -> DataFrame:
    """AUC, Brier and confusion counts per model version."""
    return E.metrics_record(_ev(spark, root))


def auc_by_segment(spark: SparkSession, root: str) -> DataFrame:
    """Exact ROC AUC per model version and urbanisation tier."""
    return E.auc_by_segment(_ev(spark, root))


def calibration_table(spark: SparkSession, root: str) -> DataFrame:
    """Reliability table per model version."""
    return E.calibration_table(_ev(spark, root))


def gains_table(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative capture of good payers per probability decile."""
    return E.gains_table(_ev(spark, root))


def ks_statistic(spark: SparkSession, root: str) -> DataFrame:
    """Kolmogorov-Smirnov separation per model version."""
    return E.ks_statistic(_ev(spark, root))


def threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Approval and bad rates per score cut-off and model version."""
    return E.threshold_sweep(_ev(spark, root))


def isotonic_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Isotonic-calibrated probability of every evaluation row."""
    out = CAL.isotonic_calibration(_ev(spark, root))
    return out.select("model_version", "client_id", "proba", "calibrated")


def probability_to_score(spark: SparkSession, root: str) -> DataFrame:
    """300-900 score of each stored probability."""
    return O.probability_scores(load(spark, root, "model_scores"))


def top_factors(spark: SparkSession, root: str) -> DataFrame:
    """Five strongest attributions per stored score."""
    return FA.top_factors(load(spark, root, "model_scores"))


def global_importance(spark: SparkSession, root: str) -> DataFrame:
    """Mean absolute attribution per model version and feature."""
    return FA.global_importance(load(spark, root, "model_scores"))


def factor_report(spark: SparkSession, root: str) -> DataFrame:
    """Display rows of the top factors per stored score."""
    return FA.factor_report(load(spark, root, "model_scores"))


def scoring_fallback(spark: SparkSession, root: str) -> DataFrame:
    """Safe failed results for unusable stored scores."""
    return O.scoring_fallback(load(spark, root, "model_scores"))


def score_stored_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Full scoring results of stored model outputs."""
    return O.score_stored_probabilities(load(spark, root, "model_scores"), load(spark, root, "borrowers"))


def score_drift_psi(spark: SparkSession, root: str) -> DataFrame:
    """Population stability of the newest version's scores against the previous one."""
    return O.score_drift_psi(load(spark, root, "model_scores"), PREVIOUS_VERSION, NEWEST_VERSION)


def rescoring_changes(spark: SparkSession, root: str) -> DataFrame:
    """Band migration between the previous and newest versions."""
    return O.rescoring_changes(load(spark, root, "model_scores"), PREVIOUS_VERSION, NEWEST_VERSION)


def portfolio_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Clients and maximum loan exposure by tier and band under the newest version."""
    return O.portfolio_exposure(load(spark, root, "model_scores"), load(spark, root, "borrowers"), NEWEST_VERSION)
