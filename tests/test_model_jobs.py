"""Training, reload, attribution and scoring laws with a small model (fast settings)."""

import math
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendspark.operators import model as ML
from lendspark.plans import model as PM
from lendspark.plans.incremental import upsert_client_features
from tests.oracle import data_root

SMALL = ML.TrainingPlan(final=ML.TreeParams(trees=8), cv=ML.TreeParams(trees=4))


@pytest.fixture(scope="module")
def trained(spark):
    base = tempfile.mkdtemp(prefix="lendspark-test-")
    record = PM.train_bundle(spark, data_root("sf0.01"), SMALL, base=base)
    return base, record, ML.ModelBundle.load(f"{base}/bundle")


def test_metrics_laws(spark, trained):
    base, rec, _ = trained
    n = spark.read.parquet(data_root("sf0.01") + "/borrowers.parquet").count()
    assert rec["tn"] + rec["fp"] + rec["fn"] + rec["tp"] == math.ceil(0.2 * n)
    assert 0 <= rec["auc_roc"] <= 1 and 0 <= rec["brier_score"] <= 1
    assert rec["auc_roc"] > 0.6
    cv = PM.read_cross_validation(spark, base).toPandas()
    assert sorted(cv.fold) == [0, 1, 2, 3, 4] and cv.n_rows.sum() == n


def test_reloaded_bundle_predicts_the_same(spark, trained):
    base, _, bundle = trained
    feats = ML.assemble(PM.scan_training_set_at(spark, f"{base}/tables"), bundle.features)
    a = bundle.calibrated_probability(feats, "a").select("client_id", "a")
    b = ML.ModelBundle.load(f"{base}/bundle").calibrated_probability(feats, "b").select("client_id", "b")
    diff = a.join(b, "client_id").select(F.max(F.abs(F.col("a") - F.col("b")))).first()[0]
    assert diff == 0.0


def test_missing_report_reads_as_empty_tables(spark):
    missing = tempfile.mkdtemp(prefix="lendspark-test-") + "/no-report-here"
    metrics, importance = PM.read_report(spark, missing)
    assert metrics.count() == 0 and importance.count() == 0
    assert importance.columns == ["feature", "importance", "rank"]
    assert metrics.columns[:2] == ["auc_roc", "brier_score"]
