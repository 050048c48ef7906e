"""Data-quality, profiling and ingestion jobs over the raw tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.operators import narrative as N
from lendspark.operators import quality as Q
from lendspark.operators import repair
from lendspark.operators import transactions as X
from lendspark.operators.matrix import FEATURES
from lendspark.plans._common import load
from lendspark.session import output_dir
from lendspark.sources.tables import check_schema, table_path
from lendspark.sources.schemas import MOMO_TX

SNAPSHOT_FIRST, SNAPSHOT_LAST = dt.date(2023, 1, 31), dt.date(2024, 6, 30)


def scan_raw_tables(spark: SparkSession, root: str) -> DataFrame:
    """Every stored transaction row with the declared types, nothing dropped or changed.

    Borrowers and telecom usage are checked against their declared schemas too.
    """
    for name in ("borrowers", "telco_usage"):
        load(spark, root, name)
    return load(spark, root, "momo_tx")


def data_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows, nulls and distinct values per column of the three raw tables."""
    return Q.data_quality_report({n: load(spark, root, n) for n in ("borrowers", "momo_tx", "telco_usage")})


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    """References to clients absent from borrowers, per table."""
    tables = {n: load(spark, root, n) for n in ("momo_tx", "telco_usage", "model_scores", "decision_log")}
    return Q.orphan_references(load(spark, root, "borrowers"), tables)


def duplicate_delivery_report(spark: SparkSession, root: str) -> DataFrame:
    """Redelivered rows and key conflicts per table."""
    keys = {"momo_tx": "tx_id", "telco_usage": "client_id", "scoring_requests": "req_seq", "model_scores": "score_id"}
    return Q.duplicate_delivery_report({n: (load(spark, root, n), k) for n, k in keys.items()})


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals and late arrivals per arrival day."""
    return Q.late_arrival_report(load(spark, root, "momo_tx"))


def daily_type_volume(spark: SparkSession, root: str) -> DataFrame:
    """Daily count and amount per transaction type."""
    return Q.daily_type_volume(load(spark, root, "momo_tx"))


def top_accounts_by_volume(spark: SparkSession, root: str) -> DataFrame:
    """The twenty accounts that moved the most money."""
    return Q.top_accounts_by_volume(load(spark, root, "momo_tx"))


def approx_active_clients_per_month(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct active clients per month."""
    return Q.approx_active_clients_per_month(load(spark, root, "momo_tx"))


def approx_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate amount quantiles per transaction type."""
    return Q.approx_amount_quantiles(load(spark, root, "momo_tx"))


def label_rate_by_segment(spark: SparkSession, root: str) -> DataFrame:
    """Good-payer share per profile and tier."""
    return Q.label_rate_by_segment(load(spark, root, "borrowers"))


def value_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Value frequencies of the client label, profile, region and operator."""
    return Q.value_distribution(load(spark, root, "borrowers"))


def dataset_summary(spark: SparkSession, root: str) -> DataFrame:
    """One-row overview of the raw data."""
    return Q.dataset_summary(load(spark, root, "borrowers"), load(spark, root, "momo_tx"),
                             load(spark, root, "telco_usage"), len(FEATURES))


def client_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Profile and scorability of the clients named in the decision log."""
    return Q.client_lookup(load(spark, root, "decision_log"), load(spark, root, "borrowers"), load(spark, root, "momo_tx"))


def split_explanations(spark: SparkSession, root: str) -> DataFrame:
    """Explanation and recommendation of each text-model reply."""
    return N.split_explanations(load(spark, root, "explanation_replies"))


def reply_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Reply, clean-split and failure counts per request channel."""
    return N.reply_coverage(load(spark, root, "scoring_requests"), load(spark, root, "explanation_replies"))


def ingest_transactions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean typed transactions; unusable rows quarantined with a reason.

    Writes the clean table partitioned by month and the quarantine, both
    replaced on each run, and returns the clean table read back.
    """
    check_schema(spark.read.parquet(table_path(root, "momo_tx")).schema, MOMO_TX, "momo_tx")
    clean, bad = Q.transaction_ingest(load(spark, root, "momo_tx"))
    base = out or output_dir(spark, root, "ingest")
    clean.write.mode("overwrite").partitionBy("mois").parquet(f"{base}/clean")
    bad.write.mode("overwrite").parquet(f"{base}/quarantine")
    back = spark.read.parquet(f"{base}/clean")
    return back.select("tx_id", "client_id", "date", "mois", "heure", "type_tx", "montant_xof", "operateur", "region",
                       "recu_le")


def repair_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Every transaction with repaired day, type and client id, and the names of its repairs.

    The repaired table and a repair log (``tx_id``, column, old and new value)
    are written, both replaced on each run.
    """
    base = output_dir(spark, root, "repair_transactions")
    repaired = repair.repair_transactions(load(spark, root, "momo_tx"), load(spark, root, "borrowers"))
    repaired.write.mode("overwrite").parquet(f"{base}/transactions")
    back = spark.read.schema(repaired.schema).parquet(f"{base}/transactions")
    back.select("tx_id", F.inline("log")).drop("repair").write.mode("overwrite").parquet(f"{base}/log")
    return back.select("tx_id", "client_id", "date", "type_tx", "montant_xof", F.col("log.repair").alias("repairs"))


def backtest_feature_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Activity features at each month end, using only rows dated up to that day."""
    months = []
    y, m = SNAPSHOT_FIRST.year, SNAPSHOT_FIRST.month
    while (y, m) <= (SNAPSHOT_LAST.year, SNAPSHOT_LAST.month):
        nxt = dt.date(y + (m == 12), m % 12 + 1, 1)
        months.append(nxt - dt.timedelta(days=1))
        y, m = nxt.year, nxt.month
    return X.activity_snapshots(load(spark, root, "momo_tx"), months)
