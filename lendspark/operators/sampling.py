"""Reproducible stratified hold-out splits and cross-validation folds.

Clients are ordered within their class by a seeded hash of the key, so the
assignment depends only on the seed and ``client_id`` -- not on row order or
partitioning.  Exact ranks come from :func:`exact_rank`, which never sends a
whole class to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendspark.operators.ranking import exact_rank

LABEL = "bon_payeur"

def seeded_key(seed: int, key: str = "client_id") -> Column:
    """A hash of ``seed`` and the key, uniform and reproducible in any engine."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key)))

def _ranked(df: DataFrame, seed: int, label: str, key: str) -> DataFrame:
    return exact_rank(df.withColumn("_h", seeded_key(seed, key)), [label], [F.col("_h"), F.col(key)], rank_col="_r")

def stratified_split(df: DataFrame, test_share: float = 0.2, seed: int = 42, label: str = LABEL,
                     key: str = "client_id") -> DataFrame:
    """Add ``is_test``: ceil(share * n) rows in all, each class floor(share * c) or one more.

    Extra rows beyond the per-class floors go to the classes with the largest
    fractional parts (ties by class value).
    """
    ranked = _ranked(df, seed, label, key)
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_c"))
    counts = counts.withColumn("_exact", F.col("_c") * F.lit(test_share)).withColumn("_base", F.floor("_exact"))
    total = df.select(F.ceil(F.count(F.lit(1)) * F.lit(test_share))).scalar()
    extra = total - counts.select(F.sum("_base")).scalar()

    order = Window.orderBy((F.col("_exact") - F.col("_base")).desc(), F.col(label))
    counts = counts.withColumn("_take", F.col("_base") + F.when(F.row_number().over(order) <= extra, 1).otherwise(0))
    j = ranked.join(counts.select(label, "_take"), label)
    return j.withColumn("is_test", F.col("_r") <= F.col("_take")).drop("_h", "_r", "_take")

def stratified_folds(df: DataFrame, k: int = 5, seed: int = 42, label: str = LABEL, key: str = "client_id") -> DataFrame:
    """Add ``fold`` in 0..k-1; within each class fold sizes differ by at most one."""
    ranked = _ranked(df, seed, label, key)
    return ranked.withColumn("fold", ((F.col("_r") - 1) % k).cast("int")).drop("_h", "_r")
