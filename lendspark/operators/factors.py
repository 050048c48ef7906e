"""Ranked feature attributions: top factors per score and global importance.

Attributions are arrays in model feature order.  Ranking happens inside each
row's array, so top factors need no shuffle.  ``sort_array`` compares structs
directly; ``array_sort`` would evaluate an expression per comparison.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendspark.functions.numeric import r4
from lendspark.operators.matrix import FEATURES

POSITIVE, NEGATIVE = "positif", "négatif"
TOP_N = 5


def feature_names(names=FEATURES) -> Column:
    return F.array(*[F.lit(n) for n in names])


def ranked_factors(attributions: Column, values: Column | None = None, top_n: int = TOP_N,
                   places: int = 4, value_places: int = 2, names=FEATURES) -> Column:
    """The ``top_n`` largest absolute attributions, largest first, ties by position.

    Each element is ``struct(feature, shap, [valeur,] impact)``; ``shap`` is
    rounded to ``places`` and ``impact`` is positive only for a value > 0.
    """
    nm = feature_names(names)

    def entry(v, i):
        return F.struct(F.coalesce(-F.abs(v), F.lit(float("inf"))).alias("k"), i.alias("pos"), v.alias("v"))

    keyed = F.transform(attributions, entry)
    top = F.slice(F.sort_array(keyed), 1, top_n)

    def out(e):
        fields = [F.get(nm, e["pos"]).alias("feature"), r4(e["v"], places).alias("shap")]
        if values is not None:
            # Looked up for the top entries only: each lookup builds the array of values anew.
            fields.append(r4(F.get(values, e["pos"]), value_places).alias("valeur"))
        fields.append(F.when(e["v"] > 0, F.lit(POSITIVE)).otherwise(F.lit(NEGATIVE)).alias("impact"))
        return F.struct(*fields)

    return F.transform(top, out)


def top_factors(scores: DataFrame) -> DataFrame:
    """One row per (score_id, rank 1-5) of scores with attributions."""
    s = scores.dropDuplicates(["score_id"]).where(F.col("attributions").isNotNull())
    f = s.select("score_id", F.posexplode(ranked_factors(F.col("attributions"))).alias("p", "f"))
    return f.select("score_id", (F.col("p") + 1).alias("rank"), "f.feature", "f.shap", "f.impact")


def global_importance(scores: DataFrame, names=FEATURES) -> DataFrame:
    """Mean absolute attribution per (model_version, feature), ranked within the version."""
    s = scores.dropDuplicates(["score_id"]).where(F.col("attributions").isNotNull())
    e = s.select("model_version", F.posexplode("attributions").alias("pos", "v")).where(F.col("pos") < len(names))
    agg = e.groupBy("model_version", "pos").agg(F.avg(F.abs("v")).alias("importance"))
    w = Window.partitionBy("model_version").orderBy(F.col("importance").desc(), F.col("pos").asc())
    return agg.select(
        "model_version", F.get(feature_names(names), F.col("pos")).alias("feature"), "importance",
        F.row_number().over(w).alias("rank"),
    )


def factor_report(scores: DataFrame) -> DataFrame:
    """Display rows of top factors: bar length relative to the strongest, direction, readable name.

    The strongest rounded magnitude is taken inside each score's factor array,
    so no shuffle is needed.
    """
    s = scores.dropDuplicates(["score_id"]).where(F.col("attributions").isNotNull())
    top = s.select("score_id", ranked_factors(F.col("attributions")).alias("f"))
    top = top.withColumn("_mx", F.array_max(F.transform("f", lambda e: F.abs(e["shap"]))))
    e = top.select("score_id", "_mx", F.posexplode("f").alias("p", "x"))
    den = F.when(F.col("_mx") == 0, F.lit(1.0)).otherwise(F.col("_mx"))
    bar = F.floor(F.abs(F.col("x.shap")) / den * F.lit(100.0)).cast("int")
    return e.select("score_id", (F.col("p") + 1).alias("rank"), F.regexp_replace("x.feature", "_", " ").alias("label"),
                    bar.alias("bar_pct"), (F.col("x.impact") == F.lit(POSITIVE)).alias("up"))
