"""Manual short forms: eleven inputs expanded to the model's 39 estimated features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendspark.functions.lookups import region_tier
from lendspark.operators.matrix import FEATURES

# Fixed values of the short form for features it does not ask for.
FORM_CONSTANTS = {
    "ratio_epargne": 0.1,
    "recence_jours": 10.0,
    "tendance_activite": 0.2,
    "nb_contacts_uniques_30j": 20.0,
    "duree_moy_appel_min": 3.5,
    "score_operateur": 2.0,
}


def _d(x):
    return F.lit(float(x))


def short_form_features(forms: DataFrame) -> DataFrame:
    """``form_id``, ``sim_id`` and the 39 features; a feature of a NULL input is NULL."""
    c = F.col
    n, m, t = c("nb_transactions").cast("double"), c("montant_moyen_xof"), c("anciennete_mois").cast("double")
    n30 = F.when(n.isNotNull(), F.greatest(_d(1), F.floor(n / _d(6)).cast("double")))
    n90 = F.when(n.isNotNull(), F.greatest(_d(1), F.floor(n / _d(2)).cast("double")))
    internet = c("internet").cast("double")
    feats = {
        "age": c("age"),
        "anciennete_mois": t,
        "log_anciennete": F.log1p(t),
        "a_emprunte_avant": c("a_emprunte").cast("double"),
        "tier_urbain": region_tier(c("region")).cast("double"),
        "score_operateur": _d(FORM_CONSTANTS["score_operateur"]),
        "recence_jours": _d(FORM_CONSTANTS["recence_jours"]),
        "nb_transactions_total": n,
        "montant_total_xof": n * m,
        "montant_moyen_xof": m,
        "montant_median_xof": m * _d(0.85),
        "montant_std_xof": m * _d(0.4),
        "montant_max_xof": m * _d(3),
        "montant_min_xof": m * _d(0.1),
        "volatilite_montant": _d(0.4),
        "mois_actifs": F.least(t, _d(18)),
        "tx_mois_moyen": n / F.greatest(t, _d(1)),
        "regularite_mensuelle": c("regularite_mensuelle"),
        "ratio_epargne": _d(FORM_CONSTANTS["ratio_epargne"]),
        "ratio_transferts": _d(0.45),
        "nb_tx_30j": n30,
        "montant_sum_30j": m * n30,
        "nb_tx_90j": n90,
        "montant_sum_90j": m * n90,
        "nb_tx_180j": n,
        "montant_sum_180j": n * m,
        "tendance_activite": _d(FORM_CONSTANTS["tendance_activite"]),
        "heure_mediane": _d(13),
        "heure_std": _d(2.5),
        "ratio_tx_heures_ouvrables": _d(0.75),
        "nb_recharges_6m": c("nb_recharges"),
        "regularite_recharge": c("regularite_recharge"),
        "nb_contacts_uniques_30j": _d(FORM_CONSTANTS["nb_contacts_uniques_30j"]),
        "duree_moy_appel_min": _d(FORM_CONSTANTS["duree_moy_appel_min"]),
        "jours_actif_30j": c("jours_actif"),
        "a_internet_mobile": internet,
        "score_connectivite": c("jours_actif") / _d(30) * _d(0.4) + internet * _d(0.2) + _d(0.2),
        "score_stabilite_telco": c("regularite_recharge") * _d(0.5) + c("nb_recharges") / _d(30) * _d(0.3) + _d(0.2),
        "log_montant_recharge": F.log1p(m * _d(0.2)),
    }
    assert tuple(feats) == FEATURES
    sim_id = F.concat(F.lit("manuel_"), F.coalesce(c("age").cast("string"), F.lit("")), F.lit("_"),
                      F.coalesce(c("region"), F.lit("")))
    return forms.select("form_id", sim_id.alias("sim_id"), *[feats[f].cast("double").alias(f) for f in FEATURES])
