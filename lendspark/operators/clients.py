"""Per-client profile features and label rule."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendspark.functions.lookups import operator_score, region_tier
from lendspark.functions.numeric import r4

# The six profile features, in model order.
CLIENT_FEATURES = ("age", "anciennete_mois", "log_anciennete", "a_emprunte_avant", "tier_urbain", "score_operateur")

# Points of each profile in the label rule.
PROFILE_POINTS = {"stable_formel": 3, "stable_informel": 2, "irrégulier": 1}
LABEL_THRESHOLD = 3


def client_features(clients: DataFrame, keep: tuple = ()) -> DataFrame:
    """Age, tenure, ``ln(1 + tenure)``, prior loan, region tier and operator score.

    ``keep`` names extra columns of ``clients`` to pass through (the label).
    """
    return clients.select(
        "client_id",
        "age",
        "anciennete_mois",
        r4(F.log1p(F.col("anciennete_mois").cast("double"))).alias("log_anciennete"),
        "a_emprunte_avant",
        region_tier(F.col("region")).alias("tier_urbain"),
        operator_score(F.col("operateur")).alias("score_operateur"),
        *keep,
    )


def rule_points(profil: Column, defaut: Column, tenure: Column, borrowed: Column) -> Column:
    """Points of the good-payer rule, before noise."""
    prof = F.coalesce(
        F.try_element_at(F.create_map(*[F.lit(x) for kv in PROFILE_POINTS.items() for x in kv]), profil), F.lit(0)
    )
    return (
        prof
        - F.when(defaut == 1, F.lit(3)).otherwise(F.lit(0))
        + F.when(tenure > 24, F.lit(1)).otherwise(F.lit(0))
        + F.when(borrowed == 1, F.lit(1)).otherwise(F.lit(0))
    ).cast("int")


def rule_label(clients: DataFrame) -> DataFrame:
    """Label bounds of the noisy rule and whether the stored label is explainable."""
    pts = rule_points(F.col("profil"), F.col("defaut_historique"), F.col("anciennete_mois"), F.col("a_emprunte_avant"))
    out = clients.select("client_id", pts.alias("points"), "bon_payeur")
    low = (F.col("points") - 1 >= LABEL_THRESHOLD).cast("int")
    high = (F.col("points") + 1 >= LABEL_THRESHOLD).cast("int")
    out = out.select("client_id", "points", low.alias("label_low"), high.alias("label_high"), "bon_payeur")
    consistent = F.coalesce(F.col("bon_payeur").between(F.col("label_low"), F.col("label_high")), F.lit(False))
    return out.withColumn("consistent", consistent)
