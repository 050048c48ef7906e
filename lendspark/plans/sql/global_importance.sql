-- Mean absolute attribution per model version and feature, ranked.
WITH s AS (SELECT DISTINCT ON (score_id) * FROM model_scores WHERE attributions IS NOT NULL),
e AS (SELECT model_version, unnest(range(1, len(attributions) + 1)) AS pos, unnest(attributions) AS v FROM s),
a AS (SELECT model_version, pos, avg(abs(v)) AS importance FROM e WHERE pos <= 39 GROUP BY 1, 2)
SELECT model_version, ['age','anciennete_mois','log_anciennete','a_emprunte_avant','tier_urbain','score_operateur','recence_jours','nb_transactions_total','montant_total_xof','montant_moyen_xof','montant_median_xof','montant_std_xof','montant_max_xof','montant_min_xof','volatilite_montant','mois_actifs','tx_mois_moyen','regularite_mensuelle','ratio_epargne','ratio_transferts','nb_tx_30j','montant_sum_30j','nb_tx_90j','montant_sum_90j','nb_tx_180j','montant_sum_180j','tendance_activite','heure_mediane','heure_std','ratio_tx_heures_ouvrables','nb_recharges_6m','regularite_recharge','nb_contacts_uniques_30j','duree_moy_appel_min','jours_actif_30j','a_internet_mobile','score_connectivite','score_stabilite_telco','log_montant_recharge'][pos] AS feature, importance,
       CAST(row_number() OVER (PARTITION BY model_version ORDER BY importance DESC, pos) AS INTEGER) AS rank
FROM a
