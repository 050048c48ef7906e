"""Feature jobs: per-client transaction, telecom and profile features.

Each job reads the raw tables of ``root`` and returns the feature table of its
name.  ``as_of`` is the day the features describe (windows and recency).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendspark.operators import clients as C
from lendspark.operators import matrix as M
from lendspark.operators import telco as T
from lendspark.operators import transactions as X
from lendspark.plans._common import load

AS_OF = X.DEFAULT_AS_OF


def transaction_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Day and month of each distinct transaction."""
    return X.transaction_calendar(load(spark, root, "momo_tx"))


def rfm(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Recency, frequency and monetary total per client."""
    return X.rfm(load(spark, root, "momo_tx"), as_of)


def amount_stats(spark: SparkSession, root: str) -> DataFrame:
    """Amount statistics per client."""
    return X.amount_stats(load(spark, root, "momo_tx"))


def amount_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Coefficient of variation of amounts per client."""
    return X.amount_volatility(load(spark, root, "momo_tx"))


def monthly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Transactions per client and active month."""
    return X.monthly_counts(load(spark, root, "momo_tx"))


def monthly_regularity(spark: SparkSession, root: str) -> DataFrame:
    """Monthly activity regularity per client."""
    return X.monthly_regularity(load(spark, root, "momo_tx"))


def savings_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Share of savings deposits per client."""
    return X.savings_ratio(load(spark, root, "momo_tx"))


def transfer_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Share of received transfers per client."""
    return X.transfer_ratio(load(spark, root, "momo_tx"))


def trailing_windows(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """30/90/180-day counts and sums per client."""
    return X.trailing_windows(load(spark, root, "momo_tx"), as_of)


def activity_trend(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Rising or fading activity per client."""
    return X.activity_trend(load(spark, root, "momo_tx"), as_of)


def hour_stats(spark: SparkSession, root: str) -> DataFrame:
    """Hour-of-day median and spread per client."""
    return X.hour_stats(load(spark, root, "momo_tx"))


def business_hours_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Share of business-hour transactions per client."""
    return X.business_hours_ratio(load(spark, root, "momo_tx"))


def transaction_features(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """The 24 transaction features per client."""
    return X.transaction_features(load(spark, root, "momo_tx"), as_of)


def telco_maxima(spark: SparkSession, root: str) -> DataFrame:
    """Table-wide telecom maxima."""
    return T.telco_maxima(load(spark, root, "telco_usage"))


def connectivity_score(spark: SparkSession, root: str) -> DataFrame:
    """Connectivity score per telecom client."""
    return T.connectivity_score(load(spark, root, "telco_usage"))


def stability_score(spark: SparkSession, root: str) -> DataFrame:
    """Stability score per telecom client."""
    return T.stability_score(load(spark, root, "telco_usage"))


def telco_features(spark: SparkSession, root: str) -> DataFrame:
    """The nine telecom features per client."""
    return T.telco_features(load(spark, root, "telco_usage"))


def client_features(spark: SparkSession, root: str) -> DataFrame:
    """The six profile features per client."""
    return C.client_features(load(spark, root, "borrowers"))


def region_tier(spark: SparkSession, root: str) -> DataFrame:
    """Urbanisation tier per client."""
    return C.client_features(load(spark, root, "borrowers")).select("client_id", "tier_urbain")


def operator_score(spark: SparkSession, root: str) -> DataFrame:
    """Operator score per client."""
    return C.client_features(load(spark, root, "borrowers")).select("client_id", "score_operateur")


def rule_label(spark: SparkSession, root: str) -> DataFrame:
    """Label rule bounds and consistency of the stored label."""
    return C.rule_label(load(spark, root, "borrowers"))


def feature_matrix(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """The 39-feature matrix with its label, computed (not written)."""
    return M.build_feature_matrix(
        load(spark, root, "borrowers"), load(spark, root, "momo_tx"), load(spark, root, "telco_usage"), as_of
    )


def type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per client and known transaction type, zero-filled."""
    return X.type_counts(load(spark, root, "momo_tx"))
