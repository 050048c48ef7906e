-- Display rows of top factors: bar relative to the strongest, direction, readable name.
WITH s AS (SELECT DISTINCT ON (score_id) * FROM model_scores WHERE attributions IS NOT NULL),
e AS (SELECT score_id, unnest(range(1, len(attributions) + 1)) AS pos, unnest(attributions) AS v FROM s),
tf AS (SELECT score_id, row_number() OVER (PARTITION BY score_id ORDER BY abs(v) DESC NULLS LAST, pos) AS rank,
              ['age','anciennete_mois','log_anciennete','a_emprunte_avant','tier_urbain','score_operateur','recence_jours','nb_transactions_total','montant_total_xof','montant_moyen_xof','montant_median_xof','montant_std_xof','montant_max_xof','montant_min_xof','volatilite_montant','mois_actifs','tx_mois_moyen','regularite_mensuelle','ratio_epargne','ratio_transferts','nb_tx_30j','montant_sum_30j','nb_tx_90j','montant_sum_90j','nb_tx_180j','montant_sum_180j','tendance_activite','heure_mediane','heure_std','ratio_tx_heures_ouvrables','nb_recharges_6m','regularite_recharge','nb_contacts_uniques_30j','duree_moy_appel_min','jours_actif_30j','a_internet_mobile','score_connectivite','score_stabilite_telco','log_montant_recharge'][pos] AS feature, round_even(v * 10000.0, 0) / 10000.0 + 0.0 AS shap,
              CASE WHEN v > 0 THEN 'positif' ELSE 'négatif' END AS impact
       FROM e QUALIFY rank <= 5),
mx AS (SELECT score_id, max(abs(shap)) AS mx FROM tf GROUP BY 1)
SELECT score_id, CAST(rank AS INTEGER) AS rank, replace(feature, '_', ' ') AS label,
       CAST(floor(abs(shap) / CASE WHEN mx = 0 THEN 1.0 ELSE mx END * 100.0) AS INTEGER) AS bar_pct, impact = 'positif' AS up
FROM tf JOIN mx USING (score_id)
