"""Per-client telecom features.

The two scores normalise by table-wide maxima.  The maxima are a one-row
aggregate planned as a scalar subquery (computed once, shipped as a value),
so scoring a row never needs a join; saved maxima can be passed instead so
that a subset scores exactly as the full table did.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendspark.functions.numeric import clip, r4, safe_div

# The nine telecom features, in model order.
TELCO_FEATURES = (
    "nb_recharges_6m", "regularite_recharge", "nb_contacts_uniques_30j", "duree_moy_appel_min",
    "jours_actif_30j", "a_internet_mobile", "score_connectivite", "score_stabilite_telco", "log_montant_recharge",
)


def telco_maxima(telco: DataFrame) -> DataFrame:
    """One row: largest contacts, recharges and call length over all rows (NULLs skipped)."""
    return telco.agg(
        F.max("nb_contacts_uniques_30j").cast("int").alias("max_contacts"),
        F.max("nb_recharges_6m").cast("int").alias("max_recharges"),
        F.max("duree_moy_appel_min").cast("double").alias("max_call_min"),
    )


def _maxima_columns(telco: DataFrame, maxima: DataFrame | dict | None) -> tuple[Column, Column, Column]:
    if isinstance(maxima, dict):
        return (F.lit(maxima["max_contacts"]), F.lit(maxima["max_recharges"]), F.lit(maxima["max_call_min"]))
    m = telco_maxima(telco) if maxima is None else maxima
    return (
        m.select("max_contacts").scalar(),
        m.select("max_recharges").scalar(),
        m.select("max_call_min").scalar(),
    )


def distinct_telco(telco: DataFrame) -> DataFrame:
    """One row per client (rows sharing a ``client_id`` are identical copies, so a hash distinct suffices)."""
    return telco.distinct()


def connectivity(contacts: Column, days: Column, internet: Column, max_contacts: Column) -> Column:
    """``contacts/max*0.4 + days/30*0.4 + internet*0.2`` rounded; NULL if an input is NULL or max is 0."""
    return r4(
        safe_div(contacts, max_contacts) * F.lit(0.4)
        + days.cast("double") / F.lit(30.0) * F.lit(0.4)
        + internet.cast("double") * F.lit(0.2)
    )


def stability(regularity: Column, recharges: Column, call_min: Column, max_recharges: Column, max_call: Column) -> Column:
    """``clip(reg,0,1)*0.5 + recharges/max*0.3 + call/max*0.2`` rounded; NULL on NULL input or 0 max."""
    return r4(
        clip(regularity, 0.0, 1.0) * F.lit(0.5)
        + safe_div(recharges, max_recharges) * F.lit(0.3)
        + safe_div(call_min, max_call) * F.lit(0.2)
    )


def telco_features(telco: DataFrame, maxima: DataFrame | dict | None = None) -> DataFrame:
    """The nine telecom features per distinct client, in model order, as doubles (NULLs kept)."""
    mc, mr, mcall = _maxima_columns(telco, maxima)
    t = distinct_telco(telco)
    return t.select(
        "client_id",
        *[F.col(c).cast("double").alias(c) for c in TELCO_FEATURES[:6]],
        connectivity(F.col("nb_contacts_uniques_30j"), F.col("jours_actif_30j"), F.col("a_internet_mobile"), mc).alias(
            "score_connectivite"
        ),
        stability(F.col("regularite_recharge"), F.col("nb_recharges_6m"), F.col("duree_moy_appel_min"), mr, mcall).alias(
            "score_stabilite_telco"
        ),
        r4(F.log1p(F.col("montant_moy_recharge"))).alias("log_montant_recharge"),
    )


def connectivity_score(telco: DataFrame) -> DataFrame:
    """Per distinct client: the connectivity score."""
    return telco_features(telco).select("client_id", "score_connectivite")


def stability_score(telco: DataFrame) -> DataFrame:
    """Per distinct client: the stability score."""
    return telco_features(telco).select("client_id", "score_stabilite_telco")
