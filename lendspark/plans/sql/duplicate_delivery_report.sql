-- Redelivered rows per table and keys whose copies differ (arrival time ignored).
SELECT 'momo_tx' AS table_name, CAST(sum(n) AS BIGINT) AS stored_rows, count(*) AS distinct_keys, CAST(sum(n) - count(*) AS BIGINT) AS extra_rows,
       count(*) FILTER (WHERE n > 1) AS repeated_keys, count(*) FILTER (WHERE v > 1) AS conflicting_keys
FROM (SELECT tx_id, count(*) AS n, count(DISTINCT row(client_id, date, heure, type_tx, montant_xof, operateur, region, recu_le)) AS v FROM momo_tx GROUP BY 1)
UNION ALL SELECT 'telco_usage' AS table_name, CAST(sum(n) AS BIGINT) AS stored_rows, count(*) AS distinct_keys, CAST(sum(n) - count(*) AS BIGINT) AS extra_rows,
       count(*) FILTER (WHERE n > 1) AS repeated_keys, count(*) FILTER (WHERE v > 1) AS conflicting_keys
FROM (SELECT client_id, count(*) AS n, count(DISTINCT row(nb_recharges_6m, montant_moy_recharge, regularite_recharge, nb_contacts_uniques_30j, duree_moy_appel_min, jours_actif_30j, a_internet_mobile)) AS v FROM telco_usage GROUP BY 1)
UNION ALL SELECT 'scoring_requests' AS table_name, CAST(sum(n) AS BIGINT) AS stored_rows, count(*) AS distinct_keys, CAST(sum(n) - count(*) AS BIGINT) AS extra_rows,
       count(*) FILTER (WHERE n > 1) AS repeated_keys, count(*) FILTER (WHERE v > 1) AS conflicting_keys
FROM (SELECT req_seq, count(*) AS n, count(DISTINCT row(channel, batch_id, body)) AS v FROM scoring_requests GROUP BY 1)
UNION ALL SELECT 'model_scores' AS table_name, CAST(sum(n) AS BIGINT) AS stored_rows, count(*) AS distinct_keys, CAST(sum(n) - count(*) AS BIGINT) AS extra_rows,
       count(*) FILTER (WHERE n > 1) AS repeated_keys, count(*) FILTER (WHERE v > 1) AS conflicting_keys
FROM (SELECT score_id, count(*) AS n, count(DISTINCT row(client_id, model_version, scored_at, proba, base_value, attributions)) AS v FROM model_scores GROUP BY 1)
