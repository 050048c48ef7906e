-- The 39 estimated features of each manual short form.
SELECT form_id, 'manuel_' || coalesce(CAST(age AS VARCHAR), '') || '_' || coalesce(region, '') AS sim_id,
       CAST(age AS DOUBLE) AS age,
       CAST(anciennete_mois AS DOUBLE) AS anciennete_mois,
       ln(1 + CAST(anciennete_mois AS DOUBLE)) AS log_anciennete,
       CAST(CAST(a_emprunte AS INTEGER) AS DOUBLE) AS a_emprunte_avant,
       CAST(CASE region WHEN 'Dakar' THEN 3 WHEN 'Thiès' THEN 2 WHEN 'Saint-Louis' THEN 2 WHEN 'Kaolack' THEN 1 WHEN 'Ziguinchor' THEN 1 WHEN 'Diourbel' THEN 1 WHEN 'Tambacounda' THEN 0 WHEN 'Kolda' THEN 0 ELSE 1 END AS DOUBLE) AS tier_urbain,
       2.0e0 AS score_operateur,
       10.0e0 AS recence_jours,
       CAST(nb_transactions AS DOUBLE) AS nb_transactions_total,
       CAST(nb_transactions AS DOUBLE) * montant_moyen_xof AS montant_total_xof,
       montant_moyen_xof AS montant_moyen_xof,
       montant_moyen_xof * 0.85e0 AS montant_median_xof,
       montant_moyen_xof * 0.4e0 AS montant_std_xof,
       montant_moyen_xof * 3.0e0 AS montant_max_xof,
       montant_moyen_xof * 0.1e0 AS montant_min_xof,
       0.4e0 AS volatilite_montant,
       least(CAST(anciennete_mois AS DOUBLE), 18.0e0) AS mois_actifs,
       CAST(nb_transactions AS DOUBLE) / greatest(CAST(anciennete_mois AS DOUBLE), 1.0e0) AS tx_mois_moyen,
       regularite_mensuelle AS regularite_mensuelle,
       0.1e0 AS ratio_epargne,
       0.45e0 AS ratio_transferts,
       CASE WHEN nb_transactions IS NOT NULL THEN greatest(1.0, CAST(floor(CAST(nb_transactions AS DOUBLE) / 6.0) AS DOUBLE)) END AS nb_tx_30j,
       montant_moyen_xof * (CASE WHEN nb_transactions IS NOT NULL THEN greatest(1.0, CAST(floor(CAST(nb_transactions AS DOUBLE) / 6.0) AS DOUBLE)) END) AS montant_sum_30j,
       CASE WHEN nb_transactions IS NOT NULL THEN greatest(1.0, CAST(floor(CAST(nb_transactions AS DOUBLE) / 2.0) AS DOUBLE)) END AS nb_tx_90j,
       montant_moyen_xof * (CASE WHEN nb_transactions IS NOT NULL THEN greatest(1.0, CAST(floor(CAST(nb_transactions AS DOUBLE) / 2.0) AS DOUBLE)) END) AS montant_sum_90j,
       CAST(nb_transactions AS DOUBLE) AS nb_tx_180j,
       CAST(nb_transactions AS DOUBLE) * montant_moyen_xof AS montant_sum_180j,
       0.2e0 AS tendance_activite,
       13.0e0 AS heure_mediane,
       2.5e0 AS heure_std,
       0.75e0 AS ratio_tx_heures_ouvrables,
       CAST(nb_recharges AS DOUBLE) AS nb_recharges_6m,
       regularite_recharge AS regularite_recharge,
       20.0e0 AS nb_contacts_uniques_30j,
       3.5e0 AS duree_moy_appel_min,
       CAST(jours_actif AS DOUBLE) AS jours_actif_30j,
       CAST(CAST(internet AS INTEGER) AS DOUBLE) AS a_internet_mobile,
       CAST(jours_actif AS DOUBLE) / 30.0e0 * 0.4e0 + CAST(CAST(internet AS INTEGER) AS DOUBLE) * 0.2e0 + 0.2e0 AS score_connectivite,
       regularite_recharge * 0.5e0 + CAST(nb_recharges AS DOUBLE) / 30.0e0 * 0.3e0 + 0.2e0 AS score_stabilite_telco,
       ln(1 + montant_moyen_xof * 0.2e0) AS log_montant_recharge
FROM short_forms
