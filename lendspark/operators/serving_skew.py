"""Compare features estimated when serving with those measured from the same clients' history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendspark.operators.matrix import FEATURES
from lendspark.operators.ranking import prefix_sums


def pair_features(served: DataFrame, measured: DataFrame, features=FEATURES) -> DataFrame:
    """Join served rows to the measured row of their client: ``served`` and ``measured`` as arrays in feature order."""
    values = F.array(*[F.col(f).cast("double") for f in features])
    return served.select("client_id", values.alias("served")).join(
        measured.select("client_id", values.alias("measured")), "client_id")


def serving_skew_report(pairs: DataFrame, features=FEATURES) -> DataFrame:
    """Per feature: means, mean absolute gap, Kolmogorov-Smirnov distance and correlation over all pairs.

    Without pairs every figure but the count is NULL; so is the correlation
    with a side that never varies.
    """
    both = pairs.select(F.posexplode(F.arrays_zip("served", "measured"))).select(
        (F.col("pos") + 1).alias("position"), "col.served", "col.measured")
    varies = (F.min("served") < F.max("served")) & (F.min("measured") < F.max("measured"))
    spread = F.stddev_pop("served") * F.stddev_pop("measured")
    stats = both.groupBy("position").agg(
        F.count(F.lit(1)).alias("pairs"), F.avg("served").alias("mean_served"), F.avg("measured").alias("mean_measured"),
        F.avg(F.abs(F.col("served") - F.col("measured"))).alias("mean_abs_gap"),
        F.when(varies, F.try_divide(F.covar_pop("served", "measured"), spread)).alias("corr"),
        F.least(F.min("served"), F.min("measured")).alias("_lo"), F.greatest(F.max("served"), F.max("measured")).alias("_hi"),
    )
    sides = F.array(F.struct(F.col("served").alias("value"), F.lit(1).alias("step")),
                    F.struct(F.col("measured").alias("value"), F.lit(-1).alias("step")))
    steps = both.select("position", F.inline(sides)).groupBy("position", "value").agg(F.sum("step").alias("step"))
    # Scaled to [0, 1], the range over which running sums are spread; the value itself breaks ties.
    scaled = F.coalesce((F.col("value") - F.col("_lo")) / F.nullif(F.col("_hi") - F.col("_lo"), F.lit(0.0)), F.lit(0.0))
    placed = steps.join(F.broadcast(stats.select("position", "_lo", "_hi")), "position").select(
        "position", F.struct(scaled.alias("scaled"), "value").alias("at"), "step")
    gaps = prefix_sums(placed, ["position"], "at", ["step"], inclusive=True, spread_by="at.scaled")
    largest = gaps.groupBy("position").agg(F.max(F.abs("cum_step")).alias("_gap"))
    names = pairs.sparkSession.range(1).select(F.posexplode(F.array(*map(F.lit, features)))).select(
        (F.col("pos") + 1).alias("position"), F.col("col").alias("feature"))
    return names.join(stats, "position", "left").join(largest, "position", "left").select(
        "position", "feature", F.coalesce("pairs", F.lit(0)).cast("long").alias("pairs"), "mean_served", "mean_measured",
        "mean_abs_gap", (F.col("_gap") / F.col("pairs")).alias("ks"), "corr")
