"""Declared schemas of the raw tables.

Every table is read with these schemas, so an all-digit id stays text and a
missing column is an error rather than a silently inferred change.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D, B, TS = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.BooleanType(), T.TimestampType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, typ, True) for name, typ in fields])


BORROWERS = _schema(
    ("client_id", S), ("age", I), ("region", S), ("operateur", S), ("profil", S),
    ("anciennete_mois", I), ("a_emprunte_avant", I), ("defaut_historique", I), ("bon_payeur", I),
)

MOMO_TX = _schema(
    ("tx_id", S), ("client_id", S), ("date", S), ("heure", I), ("type_tx", S),
    ("montant_xof", D), ("operateur", S), ("region", S), ("recu_le", TS),
)

TELCO_USAGE = _schema(
    ("client_id", S), ("nb_recharges_6m", I), ("montant_moy_recharge", D), ("regularite_recharge", D),
    ("nb_contacts_uniques_30j", I), ("duree_moy_appel_min", D), ("jours_actif_30j", I), ("a_internet_mobile", I),
)

SCORING_REQUESTS = _schema(
    ("req_seq", L), ("received_at", TS), ("channel", S), ("batch_id", S), ("body", S),
)

SHORT_FORMS = _schema(
    ("form_id", L), ("session_id", S), ("submitted_at", TS), ("nb_transactions", I),
    ("montant_moyen_xof", D), ("regularite_mensuelle", D), ("nb_recharges", I), ("regularite_recharge", D),
    ("jours_actif", I), ("internet", B), ("age", I), ("anciennete_mois", I), ("a_emprunte", B), ("region", S),
)

EXPLANATION_REPLIES = _schema(
    ("reply_id", L), ("req_seq", L), ("received_at", TS), ("reply", S),
)

DECISION_LOG = _schema(
    ("event_id", L), ("session_id", S), ("seq", L), ("request_id", S), ("client_id", S), ("score", I),
    ("risk_level", S), ("risk_emoji", S), ("decision", S), ("logged_at", TS),
)

MODEL_SCORES = T.StructType(
    [
        T.StructField("score_id", L, True),
        T.StructField("client_id", S, True),
        T.StructField("model_version", S, True),
        T.StructField("scored_at", TS, True),
        T.StructField("proba", D, True),
        T.StructField("base_value", D, True),
        T.StructField("attributions", T.ArrayType(D, True), True),
    ]
)

LOAN_OUTCOMES = _schema(
    ("outcome_id", L), ("req_seq", L), ("reported_at", TS), ("score_accorde", I), ("bon_payeur", I),
)

TABLES = {
    "borrowers": BORROWERS,
    "momo_tx": MOMO_TX,
    "telco_usage": TELCO_USAGE,
    "scoring_requests": SCORING_REQUESTS,
    "loan_outcomes": LOAN_OUTCOMES,
    "short_forms": SHORT_FORMS,
    "explanation_replies": EXPLANATION_REPLIES,
    "decision_log": DECISION_LOG,
    "model_scores": MODEL_SCORES,
}

# Natural key of each table whose rows may be delivered more than once.
TABLE_KEYS = {
    "momo_tx": "tx_id",
    "telco_usage": "client_id",
    "scoring_requests": "req_seq",
    "model_scores": "score_id",
}
