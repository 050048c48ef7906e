"""Hand-derived edge cases on small tables built here (all rows are made up)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lendspark.functions.policy import probability_to_score, with_risk_band
from lendspark.operators import telco as T
from lendspark.operators import transactions as X
from lendspark.sources.schemas import MOMO_TX, SCORING_REQUESTS, TELCO_USAGE

AS_OF = dt.date(2024, 7, 1)


def tx_rows(spark):
    # Made-up transactions: A sits on every window boundary, B is dormant, C is fading,
    # E has a future row with null hour and amount, F has a day-first date and a repeat.
    ts = dt.datetime(2024, 7, 1)
    rows = [
        ("t1", "A", "2024-06-30", 8, "épargne", 1000.0),
        ("t2", "A", "2024-06-01", 18, "transfert_reçu", 2000.0),
        ("t3", "A", "2024-05-31", 19, "transfert_envoi", 3000.0),
        ("t4", "A", "2024-01-03", 7, "transfert_reçu", 6000.0),
        ("t5", "B", "2024-01-02", 12, "retrait", 500.0),
        ("t6", "C", "2024-04-01", 21, "dépôt", 700.0),
        ("t7", "E", "2024-07-03", None, "retrait", None),
        ("t8", "F", "03/06/2024", 9, "Retrait", 100.0),
        ("t8", "F", "03/06/2024", 9, "Retrait", 100.0),
    ]
    return spark.createDataFrame([(*r, "Wave", "Dakar", ts) for r in rows], MOMO_TX)


def by_client(df):
    return {r["client_id"]: r.asDict() for r in df.collect()}


def test_transaction_features_worked_example(spark):
    f = by_client(X.transaction_features(tx_rows(spark), AS_OF))
    a, b, c, e, g = f["A"], f["B"], f["C"], f["E"], f["F"]
    assert (a["recence_jours"], a["nb_transactions_total"], a["montant_total_xof"]) == (1, 4, 12000)
    assert (a["montant_moyen_xof"], a["montant_median_xof"]) == (3000, 2500)
    assert a["montant_std_xof"] == pytest.approx(2160.2469, abs=1e-4)
    assert (a["volatilite_montant"], a["mois_actifs"], a["regularite_mensuelle"]) == (0.7201, 3, 0.567)
    assert a["tx_mois_moyen"] == pytest.approx(4 / 3)
    assert (a["ratio_epargne"], a["ratio_transferts"]) == (0.25, 0.6667)
    assert [a[k] for k in ("nb_tx_30j", "montant_sum_30j", "nb_tx_90j", "montant_sum_90j", "nb_tx_180j",
                           "montant_sum_180j")] == [2, 3000, 3, 6000, 4, 12000]
    assert (a["tendance_activite"], a["heure_mediane"], a["ratio_tx_heures_ouvrables"]) == (0.5, 13, 0.5)
    assert a["heure_std"] == pytest.approx(6.377, abs=1e-3)
    assert (b["recence_jours"], b["tendance_activite"], b["regularite_mensuelle"]) == (181, 0, 1)
    assert (c["recence_jours"], c["nb_tx_180j"], c["tendance_activite"]) == (91, 1, -1)
    assert (e["recence_jours"], e["nb_transactions_total"], e["montant_total_xof"], e["tendance_activite"]) == (-2, 1, 0, -1)
    assert (e["heure_mediane"], e["ratio_tx_heures_ouvrables"], e["mois_actifs"]) == (0, 0, 1)
    # A day-first date is not a valid day; the repeated tx_id counts once.
    assert (g["recence_jours"], g["nb_transactions_total"], g["mois_actifs"]) == (0, 1, 0)


def test_rfm_keeps_null_recency_without_valid_day(spark):
    r = by_client(X.rfm(tx_rows(spark), AS_OF))
    assert r["F"]["recence_jours"] is None and r["F"]["nb_transactions_total"] == 1


def test_telco_scores_worked_example(spark):
    rows = [("p", 20, 1000.0, 1.02, 80, 8.0, 30, 1), ("q", 10, 1000.0, 0.5, 20, 2.0, 15, 0),
            ("r", 10, 1000.0, None, 40, 4.0, 15, 1), ("r", 10, 1000.0, None, 40, 4.0, 15, 1)]
    t = by_client(T.telco_features(spark.createDataFrame(rows, TELCO_USAGE)))
    assert len(t) == 3
    assert (t["p"]["score_connectivite"], t["p"]["score_stabilite_telco"]) == (1.0, 1.0)
    assert (t["q"]["score_connectivite"], t["q"]["score_stabilite_telco"]) == (0.3, 0.45)
    assert (t["r"]["score_connectivite"], t["r"]["score_stabilite_telco"]) == (0.6, None)
    assert t["p"]["regularite_recharge"] == 1.02


@pytest.mark.parametrize("p,score,level", [
    (0.0, 300, "très élevé"), (0.1666, 399, "très élevé"), (0.1667, 400, "élevé"), (0.4166, 549, "élevé"),
    (0.4167, 550, "modéré"), (0.66666, 699, "modéré"), (0.6667, 700, "faible"), (1.0, 900, "faible"),
])
def test_score_and_band(spark, p, score, level):
    df = spark.createDataFrame([(p,)], "p double").select(probability_to_score(F.col("p")).alias("score"))
    row = with_risk_band(df).first()
    assert (row["score"], row["risk_level"]) == (score, level)


def test_nan_probability_has_no_score(spark):
    df = spark.createDataFrame([(float("nan"),), (None,)], "p double")
    assert [r[0] for r in df.select(probability_to_score(F.col("p"))).collect()] == [None, None]


def request(body):
    return '{"mobile_money": {"nb_transactions_total": 45, "montant_moyen_xof": 12000.0, "regularite_mensuelle": 0.7%s},' \
           ' "telco": {"nb_recharges_6m": 18, "regularite_recharge": 0.8, "jours_actif_30j": 24, "a_internet_mobile": 1%s},' \
           ' "profil": {"age": 30, "anciennete_mois": 24%s}}' % body


def requests_df(spark, bodies):
    ts = dt.datetime(2024, 7, 1)
    return spark.createDataFrame([(i, ts, "api", None, b) for i, b in enumerate(bodies)], SCORING_REQUESTS)
