-- Connectivity score per distinct telecom client.
WITH t AS (SELECT DISTINCT ON (client_id) * FROM telco_usage),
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
)
SELECT client_id, score_connectivite FROM tel
