-- The 39-feature matrix with its label, one row per borrower, as of 2024-07-01.
WITH tx AS (
  SELECT DISTINCT ON (tx_id) *,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day
  FROM momo_tx
),
m AS (SELECT client_id, date_trunc('month', day) AS mois, count(*) AS n FROM tx WHERE day IS NOT NULL GROUP BY 1, 2),
mr AS (SELECT client_id, count(*) AS mois_actifs, avg(n) AS tx_mois_moyen,
              round_even((least(greatest(1.0 - coalesce(stddev_samp(n), 0.0) / avg(n), 0.0), 1.0)) * 10000.0, 0) / 10000.0 + 0.0 AS regularite_mensuelle
       FROM m GROUP BY 1),
a AS (
  SELECT client_id,
         CAST(DATE '2024-07-01' - max(day) AS DOUBLE) AS recence_jours,
         CAST(count(*) AS DOUBLE) AS nb_transactions_total,
         coalesce(sum(montant_xof), 0.0) AS montant_total_xof,
         coalesce(avg(montant_xof), 0.0) AS montant_moyen_xof,
         coalesce(median(montant_xof), 0.0) AS montant_median_xof,
         coalesce(stddev_samp(montant_xof), 0.0) AS montant_std_xof,
         coalesce(max(montant_xof), 0.0) AS montant_max_xof,
         coalesce(min(montant_xof), 0.0) AS montant_min_xof,
         coalesce(round_even((stddev_samp(montant_xof) / nullif(avg(montant_xof), 0)) * 10000.0, 0) / 10000.0 + 0.0, 0.0) AS volatilite_montant,
         round_even((CAST(count(*) FILTER (WHERE type_tx = 'épargne') AS DOUBLE) / count(*)) * 10000.0, 0) / 10000.0 + 0.0 AS ratio_epargne,
         round_even((CAST(count(*) FILTER (WHERE type_tx = 'transfert_reçu') AS DOUBLE) / (count(*) FILTER (WHERE type_tx = 'transfert_envoi') + count(*) FILTER (WHERE type_tx = 'transfert_reçu') + 1e-9)) * 10000.0, 0) / 10000.0 + 0.0 AS ratio_transferts,
         CAST(count(*) FILTER (WHERE day >= DATE '2024-07-01' - INTERVAL 30 DAY AND montant_xof IS NOT NULL) AS DOUBLE) AS nb_tx_30j,
         coalesce(sum(montant_xof) FILTER (WHERE day >= DATE '2024-07-01' - INTERVAL 30 DAY), 0.0) AS montant_sum_30j,
         CAST(count(*) FILTER (WHERE day >= DATE '2024-07-01' - INTERVAL 90 DAY AND montant_xof IS NOT NULL) AS DOUBLE) AS nb_tx_90j,
         coalesce(sum(montant_xof) FILTER (WHERE day >= DATE '2024-07-01' - INTERVAL 90 DAY), 0.0) AS montant_sum_90j,
         CAST(count(*) FILTER (WHERE day >= DATE '2024-07-01' - INTERVAL 180 DAY AND montant_xof IS NOT NULL) AS DOUBLE) AS nb_tx_180j,
         coalesce(sum(montant_xof) FILTER (WHERE day >= DATE '2024-07-01' - INTERVAL 180 DAY), 0.0) AS montant_sum_180j,
         count(*) FILTER (WHERE day >= DATE '2024-07-01' - INTERVAL 180 DAY) AS any180,
         coalesce(median(CAST(heure AS DOUBLE)), 0.0) AS heure_mediane,
         coalesce(stddev_samp(heure), 0.0) AS heure_std,
         round_even((CAST(count(*) FILTER (WHERE heure BETWEEN 8 AND 18) AS DOUBLE) / count(*)) * 10000.0, 0) / 10000.0 + 0.0 AS ratio_tx_heures_ouvrables
  FROM tx GROUP BY client_id
),
txf AS (
  SELECT a.client_id, coalesce(recence_jours, 0.0) AS recence_jours, nb_transactions_total, montant_total_xof,
         montant_moyen_xof, montant_median_xof, montant_std_xof, montant_max_xof, montant_min_xof, volatilite_montant,
         CAST(coalesce(mois_actifs, 0) AS DOUBLE) AS mois_actifs, coalesce(tx_mois_moyen, 0.0) AS tx_mois_moyen,
         coalesce(regularite_mensuelle, 0.0) AS regularite_mensuelle, ratio_epargne, ratio_transferts,
         nb_tx_30j, montant_sum_30j, nb_tx_90j, montant_sum_90j, nb_tx_180j, montant_sum_180j,
         CASE WHEN any180 > 0 THEN round_even((least(greatest(2.0 * nb_tx_90j / (nb_tx_180j + 1e-9) - 1.0, -1.0), 2.0)) * 10000.0, 0) / 10000.0 + 0.0 ELSE 0.0 END
           AS tendance_activite,
         heure_mediane, heure_std, ratio_tx_heures_ouvrables
  FROM a LEFT JOIN mr USING (client_id)
),
t AS (SELECT DISTINCT ON (client_id) * FROM telco_usage),
mx AS (SELECT max(nb_contacts_uniques_30j) AS mc, max(nb_recharges_6m) AS mr, max(duree_moy_appel_min) AS mcall FROM telco_usage),
tel AS (
  SELECT client_id,
         CAST(nb_recharges_6m AS DOUBLE) AS nb_recharges_6m, regularite_recharge,
         CAST(nb_contacts_uniques_30j AS DOUBLE) AS nb_contacts_uniques_30j, duree_moy_appel_min,
         CAST(jours_actif_30j AS DOUBLE) AS jours_actif_30j, CAST(a_internet_mobile AS DOUBLE) AS a_internet_mobile,
         round_even((CAST(nb_contacts_uniques_30j AS DOUBLE) / nullif(mc, 0) * 0.4e0 + CAST(jours_actif_30j AS DOUBLE) / 30.0e0 * 0.4e0 + CAST(a_internet_mobile AS DOUBLE) * 0.2e0) * 10000.0, 0) / 10000.0 + 0.0 AS score_connectivite,
         round_even((CASE WHEN regularite_recharge IS NULL THEN NULL ELSE least(greatest(regularite_recharge, 0.0), 1.0) END * 0.5e0 + CAST(nb_recharges_6m AS DOUBLE) / nullif(mr, 0) * 0.3e0 + duree_moy_appel_min / nullif(mcall, 0) * 0.2e0) * 10000.0, 0) / 10000.0 + 0.0 AS score_stabilite_telco,
         round_even((ln(1 + montant_moy_recharge)) * 10000.0, 0) / 10000.0 + 0.0 AS log_montant_recharge
  FROM t, mx
),
cl AS (
  SELECT client_id, age, anciennete_mois,
         round_even((ln(1 + CAST(anciennete_mois AS DOUBLE))) * 10000.0, 0) / 10000.0 + 0.0 AS log_anciennete,
         a_emprunte_avant,
         CAST(CASE region WHEN 'Dakar' THEN 3 WHEN 'Thiès' THEN 2 WHEN 'Saint-Louis' THEN 2 WHEN 'Kaolack' THEN 1
                     WHEN 'Ziguinchor' THEN 1 WHEN 'Diourbel' THEN 1 WHEN 'Tambacounda' THEN 0 WHEN 'Kolda' THEN 0
                     ELSE 1 END AS INTEGER) AS tier_urbain,
         CAST(CASE operateur WHEN 'Wave' THEN 3 WHEN 'Orange' THEN 2 WHEN 'Free' THEN 1 WHEN 'Expresso' THEN 0
                     ELSE 1 END AS INTEGER) AS score_operateur,
         bon_payeur
  FROM borrowers
)
SELECT cl.client_id,
       coalesce(CASE WHEN isnan(CAST(age AS DOUBLE)) THEN NULL ELSE CAST(age AS DOUBLE) END, 0.0) AS age,
       coalesce(CASE WHEN isnan(CAST(anciennete_mois AS DOUBLE)) THEN NULL ELSE CAST(anciennete_mois AS DOUBLE) END, 0.0) AS anciennete_mois,
       coalesce(CASE WHEN isnan(CAST(log_anciennete AS DOUBLE)) THEN NULL ELSE CAST(log_anciennete AS DOUBLE) END, 0.0) AS log_anciennete,
       coalesce(CASE WHEN isnan(CAST(a_emprunte_avant AS DOUBLE)) THEN NULL ELSE CAST(a_emprunte_avant AS DOUBLE) END, 0.0) AS a_emprunte_avant,
       coalesce(CASE WHEN isnan(CAST(tier_urbain AS DOUBLE)) THEN NULL ELSE CAST(tier_urbain AS DOUBLE) END, 0.0) AS tier_urbain,
       coalesce(CASE WHEN isnan(CAST(score_operateur AS DOUBLE)) THEN NULL ELSE CAST(score_operateur AS DOUBLE) END, 0.0) AS score_operateur,
       coalesce(CASE WHEN isnan(CAST(recence_jours AS DOUBLE)) THEN NULL ELSE CAST(recence_jours AS DOUBLE) END, 0.0) AS recence_jours,
       coalesce(CASE WHEN isnan(CAST(nb_transactions_total AS DOUBLE)) THEN NULL ELSE CAST(nb_transactions_total AS DOUBLE) END, 0.0) AS nb_transactions_total,
       coalesce(CASE WHEN isnan(CAST(montant_total_xof AS DOUBLE)) THEN NULL ELSE CAST(montant_total_xof AS DOUBLE) END, 0.0) AS montant_total_xof,
       coalesce(CASE WHEN isnan(CAST(montant_moyen_xof AS DOUBLE)) THEN NULL ELSE CAST(montant_moyen_xof AS DOUBLE) END, 0.0) AS montant_moyen_xof,
       coalesce(CASE WHEN isnan(CAST(montant_median_xof AS DOUBLE)) THEN NULL ELSE CAST(montant_median_xof AS DOUBLE) END, 0.0) AS montant_median_xof,
       coalesce(CASE WHEN isnan(CAST(montant_std_xof AS DOUBLE)) THEN NULL ELSE CAST(montant_std_xof AS DOUBLE) END, 0.0) AS montant_std_xof,
       coalesce(CASE WHEN isnan(CAST(montant_max_xof AS DOUBLE)) THEN NULL ELSE CAST(montant_max_xof AS DOUBLE) END, 0.0) AS montant_max_xof,
       coalesce(CASE WHEN isnan(CAST(montant_min_xof AS DOUBLE)) THEN NULL ELSE CAST(montant_min_xof AS DOUBLE) END, 0.0) AS montant_min_xof,
       coalesce(CASE WHEN isnan(CAST(volatilite_montant AS DOUBLE)) THEN NULL ELSE CAST(volatilite_montant AS DOUBLE) END, 0.0) AS volatilite_montant,
       coalesce(CASE WHEN isnan(CAST(mois_actifs AS DOUBLE)) THEN NULL ELSE CAST(mois_actifs AS DOUBLE) END, 0.0) AS mois_actifs,
       coalesce(CASE WHEN isnan(CAST(tx_mois_moyen AS DOUBLE)) THEN NULL ELSE CAST(tx_mois_moyen AS DOUBLE) END, 0.0) AS tx_mois_moyen,
       coalesce(CASE WHEN isnan(CAST(regularite_mensuelle AS DOUBLE)) THEN NULL ELSE CAST(regularite_mensuelle AS DOUBLE) END, 0.0) AS regularite_mensuelle,
       coalesce(CASE WHEN isnan(CAST(ratio_epargne AS DOUBLE)) THEN NULL ELSE CAST(ratio_epargne AS DOUBLE) END, 0.0) AS ratio_epargne,
       coalesce(CASE WHEN isnan(CAST(ratio_transferts AS DOUBLE)) THEN NULL ELSE CAST(ratio_transferts AS DOUBLE) END, 0.0) AS ratio_transferts,
       coalesce(CASE WHEN isnan(CAST(nb_tx_30j AS DOUBLE)) THEN NULL ELSE CAST(nb_tx_30j AS DOUBLE) END, 0.0) AS nb_tx_30j,
       coalesce(CASE WHEN isnan(CAST(montant_sum_30j AS DOUBLE)) THEN NULL ELSE CAST(montant_sum_30j AS DOUBLE) END, 0.0) AS montant_sum_30j,
       coalesce(CASE WHEN isnan(CAST(nb_tx_90j AS DOUBLE)) THEN NULL ELSE CAST(nb_tx_90j AS DOUBLE) END, 0.0) AS nb_tx_90j,
       coalesce(CASE WHEN isnan(CAST(montant_sum_90j AS DOUBLE)) THEN NULL ELSE CAST(montant_sum_90j AS DOUBLE) END, 0.0) AS montant_sum_90j,
       coalesce(CASE WHEN isnan(CAST(nb_tx_180j AS DOUBLE)) THEN NULL ELSE CAST(nb_tx_180j AS DOUBLE) END, 0.0) AS nb_tx_180j,
       coalesce(CASE WHEN isnan(CAST(montant_sum_180j AS DOUBLE)) THEN NULL ELSE CAST(montant_sum_180j AS DOUBLE) END, 0.0) AS montant_sum_180j,
       coalesce(CASE WHEN isnan(CAST(tendance_activite AS DOUBLE)) THEN NULL ELSE CAST(tendance_activite AS DOUBLE) END, 0.0) AS tendance_activite,
       coalesce(CASE WHEN isnan(CAST(heure_mediane AS DOUBLE)) THEN NULL ELSE CAST(heure_mediane AS DOUBLE) END, 0.0) AS heure_mediane,
       coalesce(CASE WHEN isnan(CAST(heure_std AS DOUBLE)) THEN NULL ELSE CAST(heure_std AS DOUBLE) END, 0.0) AS heure_std,
       coalesce(CASE WHEN isnan(CAST(ratio_tx_heures_ouvrables AS DOUBLE)) THEN NULL ELSE CAST(ratio_tx_heures_ouvrables AS DOUBLE) END, 0.0) AS ratio_tx_heures_ouvrables,
       coalesce(CASE WHEN isnan(CAST(nb_recharges_6m AS DOUBLE)) THEN NULL ELSE CAST(nb_recharges_6m AS DOUBLE) END, 0.0) AS nb_recharges_6m,
       coalesce(CASE WHEN isnan(CAST(regularite_recharge AS DOUBLE)) THEN NULL ELSE CAST(regularite_recharge AS DOUBLE) END, 0.0) AS regularite_recharge,
       coalesce(CASE WHEN isnan(CAST(nb_contacts_uniques_30j AS DOUBLE)) THEN NULL ELSE CAST(nb_contacts_uniques_30j AS DOUBLE) END, 0.0) AS nb_contacts_uniques_30j,
       coalesce(CASE WHEN isnan(CAST(duree_moy_appel_min AS DOUBLE)) THEN NULL ELSE CAST(duree_moy_appel_min AS DOUBLE) END, 0.0) AS duree_moy_appel_min,
       coalesce(CASE WHEN isnan(CAST(jours_actif_30j AS DOUBLE)) THEN NULL ELSE CAST(jours_actif_30j AS DOUBLE) END, 0.0) AS jours_actif_30j,
       coalesce(CASE WHEN isnan(CAST(a_internet_mobile AS DOUBLE)) THEN NULL ELSE CAST(a_internet_mobile AS DOUBLE) END, 0.0) AS a_internet_mobile,
       coalesce(CASE WHEN isnan(CAST(score_connectivite AS DOUBLE)) THEN NULL ELSE CAST(score_connectivite AS DOUBLE) END, 0.0) AS score_connectivite,
       coalesce(CASE WHEN isnan(CAST(score_stabilite_telco AS DOUBLE)) THEN NULL ELSE CAST(score_stabilite_telco AS DOUBLE) END, 0.0) AS score_stabilite_telco,
       coalesce(CASE WHEN isnan(CAST(log_montant_recharge AS DOUBLE)) THEN NULL ELSE CAST(log_montant_recharge AS DOUBLE) END, 0.0) AS log_montant_recharge,
       CAST(bon_payeur AS INTEGER) AS bon_payeur
FROM cl LEFT JOIN txf USING (client_id) LEFT JOIN tel USING (client_id)
