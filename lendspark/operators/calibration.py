"""Isotonic calibration of probabilities against observed outcomes.

MLlib's isotonic regression pools equal inputs, runs pool-adjacent-violators
per sorted partition and merges the blocks, so no single task holds a
version's rows.  One map is fitted per group (model version); the list of
groups is tiny metadata, each fit is a distributed job.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_isotonic(df: DataFrame, feature: str = "proba", label: str = "bon_payeur"):
    """A non-decreasing map from ``feature`` to the mean of ``label`` (least squares)."""
    reg = IsotonicRegression(featuresCol=feature, labelCol=label, predictionCol="calibrated", isotonic=True)
    return reg.fit(df.select(F.col(feature).cast("double").alias(feature), F.col(label).cast("double").alias(label)))


def isotonic_calibration(ev: DataFrame, group: str = "model_version", feature: str = "proba",
                         label: str = "bon_payeur") -> DataFrame:
    """Calibrated value of every row: the fitted isotonic map of its group at its input."""
    groups = [r[0] for r in ev.select(group).distinct().collect()]
    parts = []
    for g in groups:
        rows = ev.where(F.col(group) == F.lit(g))
        model = fit_isotonic(rows, feature, label)
        parts.append(model.transform(rows.withColumn(feature, F.col(feature).cast("double"))))
    if not parts:
        return ev.withColumn("calibrated", F.lit(None).cast("double"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
