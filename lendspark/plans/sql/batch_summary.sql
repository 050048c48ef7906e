-- Item counts and all-or-nothing acceptance per batch delivery.
WITH r AS (SELECT DISTINCT ON (req_seq) req_seq, channel, batch_id, body FROM scoring_requests),
d AS (SELECT *, CASE WHEN coalesce(json_valid(body), false) THEN json_type(body) = 'OBJECT' ELSE false END AS decoded FROM r),
b AS (SELECT *, CASE WHEN decoded THEN coalesce(json_type(body, '$.requests') = 'ARRAY', false) ELSE false END AS is_batch FROM d),
it AS (
  SELECT req_seq, channel, batch_id, CAST(pos AS INTEGER) AS pos, decoded,
         CAST(json_extract(body, '$.requests[' || pos || ']') AS JSON) AS item
  FROM (SELECT *, unnest(range(CAST(json_array_length(body, '$.requests') AS BIGINT))) AS pos FROM b WHERE is_batch)
  UNION ALL SELECT req_seq, channel, batch_id, 0, decoded, CAST(body AS JSON) FROM b WHERE decoded AND NOT is_batch
  UNION ALL SELECT req_seq, channel, batch_id, NULL, decoded, NULL FROM b WHERE NOT decoded
),
c AS (SELECT req_seq, channel, batch_id, pos, decoded, item, list_sort(list_filter([CASE WHEN decoded AND coalesce(json_type(item, '$.mobile_money'), '') <> 'OBJECT' THEN 'mobile_money:missing' END,
    CASE WHEN decoded AND coalesce(json_type(item, '$.telco'), '') <> 'OBJECT' THEN 'telco:missing' END,
    CASE WHEN decoded AND coalesce(json_type(item, '$.profil'), '') <> 'OBJECT' THEN 'profil:missing' END,
    CASE WHEN decoded AND json_type(item, '$.mobile_money') = 'OBJECT' AND NOT (json_type(item, '$.mobile_money.nb_transactions_total') IS NOT NULL) THEN 'nb_transactions_total:missing' END,
    CASE WHEN decoded AND json_type(item, '$.mobile_money') = 'OBJECT' AND json_type(item, '$.mobile_money.nb_transactions_total') IS NOT NULL AND NOT ((json_type(item, '$.mobile_money.nb_transactions_total') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(json_extract(item, '$.mobile_money.nb_transactions_total') AS DOUBLE) = floor(CAST(json_extract(item, '$.mobile_money.nb_transactions_total') AS DOUBLE)))) THEN 'nb_transactions_total:type' END,
    CASE WHEN decoded AND json_type(item, '$.mobile_money') = 'OBJECT' AND json_type(item, '$.mobile_money.nb_transactions_total') IS NOT NULL AND (json_type(item, '$.mobile_money.nb_transactions_total') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(json_extract(item, '$.mobile_money.nb_transactions_total') AS DOUBLE) = floor(CAST(json_extract(item, '$.mobile_money.nb_transactions_total') AS DOUBLE))) AND (CAST(json_extract(item, '$.mobile_money.nb_transactions_total') AS DOUBLE) < 0.0 OR CAST(json_extract(item, '$.mobile_money.nb_transactions_total') AS DOUBLE) > 10000.0) THEN 'nb_transactions_total:range' END,
    CASE WHEN decoded AND json_type(item, '$.mobile_money') = 'OBJECT' AND NOT (json_type(item, '$.mobile_money.montant_moyen_xof') IS NOT NULL) THEN 'montant_moyen_xof:missing' END,
    CASE WHEN decoded AND json_type(item, '$.mobile_money') = 'OBJECT' AND json_type(item, '$.mobile_money.montant_moyen_xof') IS NOT NULL AND NOT (json_type(item, '$.mobile_money.montant_moyen_xof') IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'montant_moyen_xof:type' END,
    CASE WHEN decoded AND json_type(item, '$.mobile_money') = 'OBJECT' AND json_type(item, '$.mobile_money.montant_moyen_xof') IS NOT NULL AND json_type(item, '$.mobile_money.montant_moyen_xof') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND (CAST(json_extract(item, '$.mobile_money.montant_moyen_xof') AS DOUBLE) < 0.0 OR CAST(json_extract(item, '$.mobile_money.montant_moyen_xof') AS DOUBLE) > 5000000.0) THEN 'montant_moyen_xof:range' END,
    CASE WHEN decoded AND json_type(item, '$.mobile_money') = 'OBJECT' AND NOT (json_type(item, '$.mobile_money.regularite_mensuelle') IS NOT NULL) THEN 'regularite_mensuelle:missing' END,
    CASE WHEN decoded AND json_type(item, '$.mobile_money') = 'OBJECT' AND json_type(item, '$.mobile_money.regularite_mensuelle') IS NOT NULL AND NOT (json_type(item, '$.mobile_money.regularite_mensuelle') IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'regularite_mensuelle:type' END,
    CASE WHEN decoded AND json_type(item, '$.mobile_money') = 'OBJECT' AND json_type(item, '$.mobile_money.regularite_mensuelle') IS NOT NULL AND json_type(item, '$.mobile_money.regularite_mensuelle') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND (CAST(json_extract(item, '$.mobile_money.regularite_mensuelle') AS DOUBLE) < 0.0 OR CAST(json_extract(item, '$.mobile_money.regularite_mensuelle') AS DOUBLE) > 1.0) THEN 'regularite_mensuelle:range' END,
    CASE WHEN decoded AND json_type(item, '$.mobile_money') = 'OBJECT' AND json_type(item, '$.mobile_money.ratio_epargne') IS NOT NULL AND NOT (json_type(item, '$.mobile_money.ratio_epargne') IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'ratio_epargne:type' END,
    CASE WHEN decoded AND json_type(item, '$.mobile_money') = 'OBJECT' AND json_type(item, '$.mobile_money.ratio_epargne') IS NOT NULL AND json_type(item, '$.mobile_money.ratio_epargne') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND (CAST(json_extract(item, '$.mobile_money.ratio_epargne') AS DOUBLE) < 0.0 OR CAST(json_extract(item, '$.mobile_money.ratio_epargne') AS DOUBLE) > 1.0) THEN 'ratio_epargne:range' END,
    CASE WHEN decoded AND json_type(item, '$.mobile_money') = 'OBJECT' AND json_type(item, '$.mobile_money.tendance_activite') IS NOT NULL AND NOT (json_type(item, '$.mobile_money.tendance_activite') IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'tendance_activite:type' END,
    CASE WHEN decoded AND json_type(item, '$.mobile_money') = 'OBJECT' AND json_type(item, '$.mobile_money.tendance_activite') IS NOT NULL AND json_type(item, '$.mobile_money.tendance_activite') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND (CAST(json_extract(item, '$.mobile_money.tendance_activite') AS DOUBLE) < -1.0 OR CAST(json_extract(item, '$.mobile_money.tendance_activite') AS DOUBLE) > 2.0) THEN 'tendance_activite:range' END,
    CASE WHEN decoded AND json_type(item, '$.mobile_money') = 'OBJECT' AND json_type(item, '$.mobile_money.nb_tx_30j') IS NOT NULL AND NOT ((json_type(item, '$.mobile_money.nb_tx_30j') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(json_extract(item, '$.mobile_money.nb_tx_30j') AS DOUBLE) = floor(CAST(json_extract(item, '$.mobile_money.nb_tx_30j') AS DOUBLE)))) THEN 'nb_tx_30j:type' END,
    CASE WHEN decoded AND json_type(item, '$.mobile_money') = 'OBJECT' AND json_type(item, '$.mobile_money.nb_tx_30j') IS NOT NULL AND (json_type(item, '$.mobile_money.nb_tx_30j') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(json_extract(item, '$.mobile_money.nb_tx_30j') AS DOUBLE) = floor(CAST(json_extract(item, '$.mobile_money.nb_tx_30j') AS DOUBLE))) AND (CAST(json_extract(item, '$.mobile_money.nb_tx_30j') AS DOUBLE) < 0.0) THEN 'nb_tx_30j:range' END,
    CASE WHEN decoded AND json_type(item, '$.mobile_money') = 'OBJECT' AND json_type(item, '$.mobile_money.nb_tx_90j') IS NOT NULL AND NOT ((json_type(item, '$.mobile_money.nb_tx_90j') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(json_extract(item, '$.mobile_money.nb_tx_90j') AS DOUBLE) = floor(CAST(json_extract(item, '$.mobile_money.nb_tx_90j') AS DOUBLE)))) THEN 'nb_tx_90j:type' END,
    CASE WHEN decoded AND json_type(item, '$.mobile_money') = 'OBJECT' AND json_type(item, '$.mobile_money.nb_tx_90j') IS NOT NULL AND (json_type(item, '$.mobile_money.nb_tx_90j') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(json_extract(item, '$.mobile_money.nb_tx_90j') AS DOUBLE) = floor(CAST(json_extract(item, '$.mobile_money.nb_tx_90j') AS DOUBLE))) AND (CAST(json_extract(item, '$.mobile_money.nb_tx_90j') AS DOUBLE) < 0.0) THEN 'nb_tx_90j:range' END,
    CASE WHEN decoded AND json_type(item, '$.mobile_money') = 'OBJECT' AND json_type(item, '$.mobile_money.recence_jours') IS NOT NULL AND NOT ((json_type(item, '$.mobile_money.recence_jours') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(json_extract(item, '$.mobile_money.recence_jours') AS DOUBLE) = floor(CAST(json_extract(item, '$.mobile_money.recence_jours') AS DOUBLE)))) THEN 'recence_jours:type' END,
    CASE WHEN decoded AND json_type(item, '$.mobile_money') = 'OBJECT' AND json_type(item, '$.mobile_money.recence_jours') IS NOT NULL AND (json_type(item, '$.mobile_money.recence_jours') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(json_extract(item, '$.mobile_money.recence_jours') AS DOUBLE) = floor(CAST(json_extract(item, '$.mobile_money.recence_jours') AS DOUBLE))) AND (CAST(json_extract(item, '$.mobile_money.recence_jours') AS DOUBLE) < 0.0 OR CAST(json_extract(item, '$.mobile_money.recence_jours') AS DOUBLE) > 365.0) THEN 'recence_jours:range' END,
    CASE WHEN decoded AND json_type(item, '$.telco') = 'OBJECT' AND NOT (json_type(item, '$.telco.nb_recharges_6m') IS NOT NULL) THEN 'nb_recharges_6m:missing' END,
    CASE WHEN decoded AND json_type(item, '$.telco') = 'OBJECT' AND json_type(item, '$.telco.nb_recharges_6m') IS NOT NULL AND NOT ((json_type(item, '$.telco.nb_recharges_6m') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(json_extract(item, '$.telco.nb_recharges_6m') AS DOUBLE) = floor(CAST(json_extract(item, '$.telco.nb_recharges_6m') AS DOUBLE)))) THEN 'nb_recharges_6m:type' END,
    CASE WHEN decoded AND json_type(item, '$.telco') = 'OBJECT' AND json_type(item, '$.telco.nb_recharges_6m') IS NOT NULL AND (json_type(item, '$.telco.nb_recharges_6m') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(json_extract(item, '$.telco.nb_recharges_6m') AS DOUBLE) = floor(CAST(json_extract(item, '$.telco.nb_recharges_6m') AS DOUBLE))) AND (CAST(json_extract(item, '$.telco.nb_recharges_6m') AS DOUBLE) < 0.0 OR CAST(json_extract(item, '$.telco.nb_recharges_6m') AS DOUBLE) > 365.0) THEN 'nb_recharges_6m:range' END,
    CASE WHEN decoded AND json_type(item, '$.telco') = 'OBJECT' AND NOT (json_type(item, '$.telco.regularite_recharge') IS NOT NULL) THEN 'regularite_recharge:missing' END,
    CASE WHEN decoded AND json_type(item, '$.telco') = 'OBJECT' AND json_type(item, '$.telco.regularite_recharge') IS NOT NULL AND NOT (json_type(item, '$.telco.regularite_recharge') IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'regularite_recharge:type' END,
    CASE WHEN decoded AND json_type(item, '$.telco') = 'OBJECT' AND json_type(item, '$.telco.regularite_recharge') IS NOT NULL AND json_type(item, '$.telco.regularite_recharge') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND (CAST(json_extract(item, '$.telco.regularite_recharge') AS DOUBLE) < 0.0 OR CAST(json_extract(item, '$.telco.regularite_recharge') AS DOUBLE) > 1.0) THEN 'regularite_recharge:range' END,
    CASE WHEN decoded AND json_type(item, '$.telco') = 'OBJECT' AND NOT (json_type(item, '$.telco.jours_actif_30j') IS NOT NULL) THEN 'jours_actif_30j:missing' END,
    CASE WHEN decoded AND json_type(item, '$.telco') = 'OBJECT' AND json_type(item, '$.telco.jours_actif_30j') IS NOT NULL AND NOT ((json_type(item, '$.telco.jours_actif_30j') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(json_extract(item, '$.telco.jours_actif_30j') AS DOUBLE) = floor(CAST(json_extract(item, '$.telco.jours_actif_30j') AS DOUBLE)))) THEN 'jours_actif_30j:type' END,
    CASE WHEN decoded AND json_type(item, '$.telco') = 'OBJECT' AND json_type(item, '$.telco.jours_actif_30j') IS NOT NULL AND (json_type(item, '$.telco.jours_actif_30j') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(json_extract(item, '$.telco.jours_actif_30j') AS DOUBLE) = floor(CAST(json_extract(item, '$.telco.jours_actif_30j') AS DOUBLE))) AND (CAST(json_extract(item, '$.telco.jours_actif_30j') AS DOUBLE) < 0.0 OR CAST(json_extract(item, '$.telco.jours_actif_30j') AS DOUBLE) > 30.0) THEN 'jours_actif_30j:range' END,
    CASE WHEN decoded AND json_type(item, '$.telco') = 'OBJECT' AND json_type(item, '$.telco.nb_contacts_uniques_30j') IS NOT NULL AND NOT ((json_type(item, '$.telco.nb_contacts_uniques_30j') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(json_extract(item, '$.telco.nb_contacts_uniques_30j') AS DOUBLE) = floor(CAST(json_extract(item, '$.telco.nb_contacts_uniques_30j') AS DOUBLE)))) THEN 'nb_contacts_uniques_30j:type' END,
    CASE WHEN decoded AND json_type(item, '$.telco') = 'OBJECT' AND json_type(item, '$.telco.nb_contacts_uniques_30j') IS NOT NULL AND (json_type(item, '$.telco.nb_contacts_uniques_30j') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(json_extract(item, '$.telco.nb_contacts_uniques_30j') AS DOUBLE) = floor(CAST(json_extract(item, '$.telco.nb_contacts_uniques_30j') AS DOUBLE))) AND (CAST(json_extract(item, '$.telco.nb_contacts_uniques_30j') AS DOUBLE) < 0.0 OR CAST(json_extract(item, '$.telco.nb_contacts_uniques_30j') AS DOUBLE) > 500.0) THEN 'nb_contacts_uniques_30j:range' END,
    CASE WHEN decoded AND json_type(item, '$.telco') = 'OBJECT' AND json_type(item, '$.telco.duree_moy_appel_min') IS NOT NULL AND NOT (json_type(item, '$.telco.duree_moy_appel_min') IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'duree_moy_appel_min:type' END,
    CASE WHEN decoded AND json_type(item, '$.telco') = 'OBJECT' AND json_type(item, '$.telco.duree_moy_appel_min') IS NOT NULL AND json_type(item, '$.telco.duree_moy_appel_min') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND (CAST(json_extract(item, '$.telco.duree_moy_appel_min') AS DOUBLE) < 0.0 OR CAST(json_extract(item, '$.telco.duree_moy_appel_min') AS DOUBLE) > 60.0) THEN 'duree_moy_appel_min:range' END,
    CASE WHEN decoded AND json_type(item, '$.telco') = 'OBJECT' AND json_type(item, '$.telco.a_internet_mobile') IS NOT NULL AND NOT ((json_type(item, '$.telco.a_internet_mobile') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(json_extract(item, '$.telco.a_internet_mobile') AS DOUBLE) = floor(CAST(json_extract(item, '$.telco.a_internet_mobile') AS DOUBLE)))) THEN 'a_internet_mobile:type' END,
    CASE WHEN decoded AND json_type(item, '$.telco') = 'OBJECT' AND json_type(item, '$.telco.a_internet_mobile') IS NOT NULL AND (json_type(item, '$.telco.a_internet_mobile') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(json_extract(item, '$.telco.a_internet_mobile') AS DOUBLE) = floor(CAST(json_extract(item, '$.telco.a_internet_mobile') AS DOUBLE))) AND (CAST(json_extract(item, '$.telco.a_internet_mobile') AS DOUBLE) < 0.0 OR CAST(json_extract(item, '$.telco.a_internet_mobile') AS DOUBLE) > 1.0) THEN 'a_internet_mobile:range' END,
    CASE WHEN decoded AND json_type(item, '$.telco') = 'OBJECT' AND json_type(item, '$.telco.montant_moy_recharge') IS NOT NULL AND NOT (json_type(item, '$.telco.montant_moy_recharge') IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'montant_moy_recharge:type' END,
    CASE WHEN decoded AND json_type(item, '$.telco') = 'OBJECT' AND json_type(item, '$.telco.montant_moy_recharge') IS NOT NULL AND json_type(item, '$.telco.montant_moy_recharge') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND (CAST(json_extract(item, '$.telco.montant_moy_recharge') AS DOUBLE) < 0.0) THEN 'montant_moy_recharge:range' END,
    CASE WHEN decoded AND json_type(item, '$.profil') = 'OBJECT' AND NOT (json_type(item, '$.profil.age') IS NOT NULL) THEN 'age:missing' END,
    CASE WHEN decoded AND json_type(item, '$.profil') = 'OBJECT' AND json_type(item, '$.profil.age') IS NOT NULL AND NOT ((json_type(item, '$.profil.age') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(json_extract(item, '$.profil.age') AS DOUBLE) = floor(CAST(json_extract(item, '$.profil.age') AS DOUBLE)))) THEN 'age:type' END,
    CASE WHEN decoded AND json_type(item, '$.profil') = 'OBJECT' AND json_type(item, '$.profil.age') IS NOT NULL AND (json_type(item, '$.profil.age') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(json_extract(item, '$.profil.age') AS DOUBLE) = floor(CAST(json_extract(item, '$.profil.age') AS DOUBLE))) AND (CAST(json_extract(item, '$.profil.age') AS DOUBLE) < 18.0 OR CAST(json_extract(item, '$.profil.age') AS DOUBLE) > 100.0) THEN 'age:range' END,
    CASE WHEN decoded AND json_type(item, '$.profil') = 'OBJECT' AND NOT (json_type(item, '$.profil.anciennete_mois') IS NOT NULL) THEN 'anciennete_mois:missing' END,
    CASE WHEN decoded AND json_type(item, '$.profil') = 'OBJECT' AND json_type(item, '$.profil.anciennete_mois') IS NOT NULL AND NOT ((json_type(item, '$.profil.anciennete_mois') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(json_extract(item, '$.profil.anciennete_mois') AS DOUBLE) = floor(CAST(json_extract(item, '$.profil.anciennete_mois') AS DOUBLE)))) THEN 'anciennete_mois:type' END,
    CASE WHEN decoded AND json_type(item, '$.profil') = 'OBJECT' AND json_type(item, '$.profil.anciennete_mois') IS NOT NULL AND (json_type(item, '$.profil.anciennete_mois') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(json_extract(item, '$.profil.anciennete_mois') AS DOUBLE) = floor(CAST(json_extract(item, '$.profil.anciennete_mois') AS DOUBLE))) AND (CAST(json_extract(item, '$.profil.anciennete_mois') AS DOUBLE) < 1.0 OR CAST(json_extract(item, '$.profil.anciennete_mois') AS DOUBLE) > 240.0) THEN 'anciennete_mois:range' END,
    CASE WHEN decoded AND json_type(item, '$.profil') = 'OBJECT' AND json_type(item, '$.profil.a_emprunte_avant') IS NOT NULL AND NOT ((json_type(item, '$.profil.a_emprunte_avant') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(json_extract(item, '$.profil.a_emprunte_avant') AS DOUBLE) = floor(CAST(json_extract(item, '$.profil.a_emprunte_avant') AS DOUBLE)))) THEN 'a_emprunte_avant:type' END,
    CASE WHEN decoded AND json_type(item, '$.profil') = 'OBJECT' AND json_type(item, '$.profil.a_emprunte_avant') IS NOT NULL AND (json_type(item, '$.profil.a_emprunte_avant') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(json_extract(item, '$.profil.a_emprunte_avant') AS DOUBLE) = floor(CAST(json_extract(item, '$.profil.a_emprunte_avant') AS DOUBLE))) AND (CAST(json_extract(item, '$.profil.a_emprunte_avant') AS DOUBLE) < 0.0 OR CAST(json_extract(item, '$.profil.a_emprunte_avant') AS DOUBLE) > 1.0) THEN 'a_emprunte_avant:range' END,
    CASE WHEN decoded AND json_type(item, '$.profil') = 'OBJECT' AND json_type(item, '$.profil.region') IS NOT NULL AND NOT (json_type(item, '$.profil.region') = 'VARCHAR') THEN 'region:type' END,
    CASE WHEN decoded AND json_type(item, '$.profil') = 'OBJECT' AND json_type(item, '$.profil.region') IS NOT NULL AND json_type(item, '$.profil.region') = 'VARCHAR' AND json_extract_string(item, '$.profil.region') NOT IN ('Dakar', 'Thiès', 'Saint-Louis', 'Kaolack', 'Ziguinchor', 'Diourbel', 'Tambacounda', 'Kolda') THEN 'region:enum' END,
    CASE WHEN decoded AND json_type(item, '$.profil') = 'OBJECT' AND json_type(item, '$.profil.operateur') IS NOT NULL AND NOT (json_type(item, '$.profil.operateur') = 'VARCHAR') THEN 'operateur:type' END,
    CASE WHEN decoded AND json_type(item, '$.profil') = 'OBJECT' AND json_type(item, '$.profil.operateur') IS NOT NULL AND json_type(item, '$.profil.operateur') = 'VARCHAR' AND json_extract_string(item, '$.profil.operateur') NOT IN ('Wave', 'Orange', 'Free', 'Expresso') THEN 'operateur:enum' END,
    CASE WHEN decoded AND json_type(item, '$.with_explanation') IS NOT NULL AND json_type(item, '$.with_explanation') <> 'BOOLEAN' THEN 'with_explanation:type' END,
    CASE WHEN NOT decoded THEN 'body:json' END], lambda x: x IS NOT NULL)) AS reasons FROM it),
v AS (SELECT *, len(reasons) = 0 AS valid FROM c)
SELECT b.req_seq, b.batch_id,
       CAST(CASE WHEN b.is_batch THEN json_array_length(b.body, '$.requests') ELSE 0 END AS INTEGER) AS total,
       CAST(CASE WHEN b.is_batch THEN coalesce(s.n_valid, 0) ELSE 0 END AS INTEGER) AS valid_items,
       CAST(CASE WHEN b.is_batch THEN json_array_length(b.body, '$.requests') - coalesce(s.n_valid, 0) ELSE 0 END AS INTEGER) AS invalid_items,
       b.decoded AND b.is_batch AND json_array_length(b.body, '$.requests') BETWEEN 1 AND 50
         AND json_array_length(b.body, '$.requests') = coalesce(s.n_valid, 0) AS accepted
FROM b LEFT JOIN (SELECT req_seq, count(*) FILTER (WHERE valid) AS n_valid FROM v GROUP BY 1) s USING (req_seq)
WHERE b.channel = 'batch'
