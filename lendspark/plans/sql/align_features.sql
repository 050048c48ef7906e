-- Transaction features aligned to the 39 model features: absent ones 0, none unscorable.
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
)
SELECT client_id, 0.0 AS age, 0.0 AS anciennete_mois, 0.0 AS log_anciennete, 0.0 AS a_emprunte_avant, 0.0 AS tier_urbain, 0.0 AS score_operateur, CAST(recence_jours AS DOUBLE) AS recence_jours, CAST(nb_transactions_total AS DOUBLE) AS nb_transactions_total, CAST(montant_total_xof AS DOUBLE) AS montant_total_xof, CAST(montant_moyen_xof AS DOUBLE) AS montant_moyen_xof, CAST(montant_median_xof AS DOUBLE) AS montant_median_xof, CAST(montant_std_xof AS DOUBLE) AS montant_std_xof, CAST(montant_max_xof AS DOUBLE) AS montant_max_xof, CAST(montant_min_xof AS DOUBLE) AS montant_min_xof, CAST(volatilite_montant AS DOUBLE) AS volatilite_montant, CAST(mois_actifs AS DOUBLE) AS mois_actifs, CAST(tx_mois_moyen AS DOUBLE) AS tx_mois_moyen, CAST(regularite_mensuelle AS DOUBLE) AS regularite_mensuelle, CAST(ratio_epargne AS DOUBLE) AS ratio_epargne, CAST(ratio_transferts AS DOUBLE) AS ratio_transferts, CAST(nb_tx_30j AS DOUBLE) AS nb_tx_30j, CAST(montant_sum_30j AS DOUBLE) AS montant_sum_30j, CAST(nb_tx_90j AS DOUBLE) AS nb_tx_90j, CAST(montant_sum_90j AS DOUBLE) AS montant_sum_90j, CAST(nb_tx_180j AS DOUBLE) AS nb_tx_180j, CAST(montant_sum_180j AS DOUBLE) AS montant_sum_180j, CAST(tendance_activite AS DOUBLE) AS tendance_activite, CAST(heure_mediane AS DOUBLE) AS heure_mediane, CAST(heure_std AS DOUBLE) AS heure_std, CAST(ratio_tx_heures_ouvrables AS DOUBLE) AS ratio_tx_heures_ouvrables, 0.0 AS nb_recharges_6m, 0.0 AS regularite_recharge, 0.0 AS nb_contacts_uniques_30j, 0.0 AS duree_moy_appel_min, 0.0 AS jours_actif_30j, 0.0 AS a_internet_mobile, 0.0 AS score_connectivite, 0.0 AS score_stabilite_telco, 0.0 AS log_montant_recharge, false AS unscorable FROM txf
