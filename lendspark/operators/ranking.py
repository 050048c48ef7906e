"""Exact ranks and running totals without a single-partition window.

A window ordered over a whole group sends the group to one task.  These
helpers keep the work spread out:

* :func:`exact_rank` range-partitions on the sort order (the sampled bounds
  split even one hot value by the tie-breaking columns), numbers rows inside
  each partition, and adds the counts of earlier partitions of the same group
  from a table with one row per (group, partition).
* :func:`prefix_sums` computes running sums over values that lie in [0, 1]
  (probabilities): a small per-bucket total table gives each bucket its
  offset, and a window runs only inside one bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendspark.session import work_dir


def exact_rank(df: DataFrame, part_cols: list[str], order: list[Column], rank_col: str = "rank",
               partitions: int | None = None) -> DataFrame:
    """Add ``rank_col`` = 1..n within ``part_cols`` following ``order`` (a total order).

    The numbered rows are checkpointed to the shared checkpoint folder, so the
    range bounds and positions cannot change if a task is recomputed.
    """
    spark = df.sparkSession
    work_dir(spark)
    n = partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    keys = [F.col(c) for c in part_cols] + list(order)
    numbered = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint()
    )
    counts = numbered.groupBy(*part_cols, "_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    before = Window.partitionBy(*part_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    out = numbered.join(counts.select(*part_cols, "_pid", "_before", "_first"), [*part_cols, "_pid"])
    return out.withColumn(rank_col, (F.col("_before") + F.col("_pos") - F.col("_first") + 1).cast("long")).drop(
        "_pid", "_pos", "_before", "_first"
    )


def prefix_sums(df: DataFrame, part_cols: list[str], value_col: str, sum_cols: list[str], inclusive: bool,
                buckets: int = 1024, spread_by: str | None = None) -> DataFrame:
    """Running sums of ``sum_cols`` in increasing ``value_col`` within ``part_cols``.

    ``df`` must hold one row per (part, value) -- aggregate first.  Values are
    expected in [0, 1]; others fall in the first or last bucket, which keeps
    the bucket order monotone.  Adds ``cum_<c>`` for each column, including
    the current row when ``inclusive``.  For other values, ``spread_by`` names
    a number in [0, 1] that never falls as ``value_col`` rises.
    """
    b = F.least(F.greatest(F.floor(F.col(spread_by or value_col) * F.lit(buckets)), F.lit(0)), F.lit(buckets - 1)).cast("int")
    rows = df.withColumn("_bucket", b)
    totals = rows.groupBy(*part_cols, "_bucket").agg(*[F.sum(c).alias(f"_bt_{c}") for c in sum_cols])
    wb = Window.partitionBy(*part_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(
        *part_cols, "_bucket", *[F.coalesce(F.sum(f"_bt_{c}").over(wb), F.lit(0)).alias(f"_off_{c}") for c in sum_cols]
    )
    rows = rows.join(totals, [*part_cols, "_bucket"])
    end = 0 if inclusive else -1
    wi = Window.partitionBy(*part_cols, "_bucket").orderBy(value_col).rowsBetween(Window.unboundedPreceding, end)
    return rows.select(
        *df.columns,
        *[(F.col(f"_off_{c}") + F.coalesce(F.sum(c).over(wi), F.lit(0))).alias(f"cum_{c}") for c in sum_cols],
    )
