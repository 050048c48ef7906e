-- Full scoring results of stored outputs of known borrowers, failures kept.
WITH s AS (SELECT DISTINCT ON (score_id) * FROM model_scores),
o AS (SELECT *, (proba IS NULL OR isnan(proba) OR proba < 0 OR proba > 1) OR (attributions IS NULL OR len(attributions) <> 39) AS failed FROM s),
q AS (SELECT *, CASE WHEN failed THEN 0 ELSE CAST(floor(300.0 + 600.0 * proba) AS INTEGER) END AS score,
             CASE WHEN failed THEN 0.0 ELSE proba END AS p, CASE WHEN (proba IS NULL OR isnan(proba) OR proba < 0 OR proba > 1) AND (attributions IS NULL OR len(attributions) <> 39) THEN 'probabilité inutilisable; attributions inutilisables' WHEN (proba IS NULL OR isnan(proba) OR proba < 0 OR proba > 1) THEN 'probabilité inutilisable' WHEN (attributions IS NULL OR len(attributions) <> 39) THEN 'attributions inutilisables' END AS error FROM o),
band AS (SELECT *, CASE WHEN score >= 700 THEN 'faible' WHEN score >= 550 THEN 'modéré' WHEN score >= 400 THEN 'élevé' ELSE 'très élevé' END AS risk_level,
       CASE WHEN score >= 700 THEN '🟢' WHEN score >= 550 THEN '🟡' WHEN score >= 400 THEN '🟠' ELSE '🔴' END AS risk_emoji,
       CAST(CASE WHEN score >= 700 THEN 500000 WHEN score >= 550 THEN 200000 WHEN score >= 400 THEN 75000 ELSE 0 END AS INTEGER) AS montant_max_xof,
       CAST(CASE WHEN score >= 700 THEN 12 WHEN score >= 550 THEN 6 WHEN score >= 400 THEN 3 ELSE 0 END AS INTEGER) AS duree_max_mois,
       CASE WHEN score >= 700 THEN 'APPROUVÉ' WHEN score >= 400 THEN 'RÉVISION MANUELLE' ELSE 'REFUSÉ' END AS decision FROM q),
e AS (SELECT score_id, unnest(range(1, len(attributions) + 1)) AS pos, unnest(attributions) AS v FROM band WHERE NOT failed),
tf AS (SELECT score_id, row_number() OVER (PARTITION BY score_id ORDER BY abs(v) DESC NULLS LAST, pos) AS rank,
              ['age','anciennete_mois','log_anciennete','a_emprunte_avant','tier_urbain','score_operateur','recence_jours','nb_transactions_total','montant_total_xof','montant_moyen_xof','montant_median_xof','montant_std_xof','montant_max_xof','montant_min_xof','volatilite_montant','mois_actifs','tx_mois_moyen','regularite_mensuelle','ratio_epargne','ratio_transferts','nb_tx_30j','montant_sum_30j','nb_tx_90j','montant_sum_90j','nb_tx_180j','montant_sum_180j','tendance_activite','heure_mediane','heure_std','ratio_tx_heures_ouvrables','nb_recharges_6m','regularite_recharge','nb_contacts_uniques_30j','duree_moy_appel_min','jours_actif_30j','a_internet_mobile','score_connectivite','score_stabilite_telco','log_montant_recharge'][pos] AS feature, round_even(v * 10000.0, 0) / 10000.0 + 0.0 AS shap,
              CASE WHEN v > 0 THEN 'positif' ELSE 'négatif' END AS impact
       FROM e QUALIFY rank <= 5),
fl AS (SELECT score_id, list({'feature': feature, 'shap': shap, 'impact': impact} ORDER BY rank) AS shap_factors FROM tf GROUP BY 1)
SELECT b.score_id, b.client_id, b.model_version, round_even(b.p * 10000.0, 0) / 10000.0 + 0.0 AS proba, b.score,
       b.risk_level, b.risk_emoji, b.decision, b.montant_max_xof, b.duree_max_mois,
       coalesce(fl.shap_factors, []) AS shap_factors, b.error
FROM band b LEFT JOIN fl USING (score_id)
WHERE b.client_id IN (SELECT client_id FROM borrowers)
