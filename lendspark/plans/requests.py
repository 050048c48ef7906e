"""Request jobs: decode raw bodies, fill defaults, validate and expand to features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.operators import matrix as M
from lendspark.operators import requests as R
from lendspark.operators import serving_skew
from lendspark.operators import short_forms as SF
from lendspark.operators import transactions as X
from lendspark.plans._common import load
from lendspark.session import output_dir
from lendspark.sources.files import write_json_lines


def decode_requests(spark: SparkSession, root: str) -> DataFrame:
    """One row per request item of the raw bodies."""
    return R.item_flags(R.decode_requests(load(spark, root, "scoring_requests")))


def request_defaults(spark: SparkSession, root: str) -> DataFrame:
    """Items with all three objects, optional fields defaulted."""
    d = R.request_defaults(R.decode_requests(load(spark, root, "scoring_requests")))
    return d.select("req_seq", "pos", *[f.name for f in R.FIELDS if f.kind != "str"], "region", "operateur", "with_explanation")


def write_quarantine(checked: DataFrame, path: str) -> None:
    """Write rejected items (req_seq, pos, raw body, reasons) as JSON lines."""
    bad = checked.where(~F.col("valid")).select("req_seq", "pos", "channel", "body", "reasons")
    write_json_lines(bad, path)


def request_validation(spark: SparkSession, root: str) -> DataFrame:
    """Valid flag and sorted reason codes of every item; rejected items go to quarantine.

    The checked items are written once and both outputs are read from that
    table, so every body is parsed once.
    """
    checked = R.validate_requests(R.decode_requests(load(spark, root, "scoring_requests")))
    stage = output_dir(spark, root, "request_validation", "checked")
    checked.select("req_seq", "pos", "channel", "body", "valid", "reasons").write.mode("overwrite").parquet(stage)
    staged = spark.read.parquet(stage)
    write_quarantine(staged, output_dir(spark, root, "quarantine", "request_validation"))
    return staged.select("req_seq", "pos", "valid", "reasons")


def request_features(spark: SparkSession, root: str) -> DataFrame:
    """The 39 estimated features of each valid request item."""
    checked = R.validate_requests(R.decode_requests(load(spark, root, "scoring_requests")))
    return R.request_features(checked.where(F.col("valid")))


def serving_skew_report(spark: SparkSession, root: str) -> DataFrame:
    """Per model feature, how the values estimated from requests differ from the same clients' measured ones.

    The pairs are written once, as the report reads them several times.
    """
    checked = R.validate_requests(R.decode_requests(load(spark, root, "scoring_requests")))
    valid = checked.where(F.col("valid")).withColumn("client_id", R.client_id_of(F.col("item")))
    served = R.request_features(valid, ("client_id",))
    measured = M.build_feature_matrix(load(spark, root, "borrowers"), X.together_by_client(load(spark, root, "momo_tx")),
                                      load(spark, root, "telco_usage"), X.DEFAULT_AS_OF)
    pairs = serving_skew.pair_features(served, measured)
    path = output_dir(spark, root, "serving_skew", "pairs")
    pairs.write.mode("overwrite").parquet(path)
    return serving_skew.serving_skew_report(spark.read.schema(pairs.schema).parquet(path))


def batch_summary(spark: SparkSession, root: str) -> DataFrame:
    """Item counts and acceptance per batch delivery."""
    return R.batch_summary(load(spark, root, "scoring_requests"))


def request_rejection_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rejected items per channel and reason."""
    return R.request_rejection_summary(load(spark, root, "scoring_requests"))


def short_form_features(spark: SparkSession, root: str) -> DataFrame:
    """The 39 estimated features of each manual short form."""
    return SF.short_form_features(load(spark, root, "short_forms"))


def align_features(spark: SparkSession, root: str) -> DataFrame:
    """Transaction features plus a type count, aligned to the 39 model features."""
    tx = load(spark, root, "momo_tx")
    feats = X.transaction_features(tx).join(X.type_counts(tx).select("client_id", "nb_retrait"), "client_id", "left")
    return M.align_features(feats)
