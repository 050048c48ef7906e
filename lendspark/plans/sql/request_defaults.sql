-- Items with all three objects, optional fields filled with their defaults.
WITH r AS (SELECT DISTINCT ON (req_seq) req_seq, channel, batch_id, body FROM scoring_requests),
d AS (SELECT *, CASE WHEN coalesce(json_valid(body), false) THEN json_type(body) = 'OBJECT' ELSE false END AS decoded FROM r),
b AS (SELECT *, CASE WHEN decoded THEN coalesce(json_type(body, '$.requests') = 'ARRAY', false) ELSE false END AS is_batch FROM d),
it AS (
  SELECT req_seq, channel, batch_id, CAST(pos AS INTEGER) AS pos, decoded,
         CAST(json_extract(body, '$.requests[' || pos || ']') AS JSON) AS item
  FROM (SELECT *, unnest(range(CAST(json_array_length(body, '$.requests') AS BIGINT))) AS pos FROM b WHERE is_batch)
  UNION ALL SELECT req_seq, channel, batch_id, 0, decoded, CAST(body AS JSON) FROM b WHERE decoded AND NOT is_batch
  UNION ALL SELECT req_seq, channel, batch_id, NULL, decoded, NULL FROM b WHERE NOT decoded
)
SELECT req_seq, pos,
       CASE WHEN json_type(item, '$.mobile_money.nb_transactions_total') IS NOT NULL THEN CASE WHEN json_type(item, '$.mobile_money.nb_transactions_total') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(item, '$.mobile_money.nb_transactions_total') AS DOUBLE) END ELSE CAST(NULL AS DOUBLE) END AS nb_transactions_total,
       CASE WHEN json_type(item, '$.mobile_money.montant_moyen_xof') IS NOT NULL THEN CASE WHEN json_type(item, '$.mobile_money.montant_moyen_xof') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(item, '$.mobile_money.montant_moyen_xof') AS DOUBLE) END ELSE CAST(NULL AS DOUBLE) END AS montant_moyen_xof,
       CASE WHEN json_type(item, '$.mobile_money.regularite_mensuelle') IS NOT NULL THEN CASE WHEN json_type(item, '$.mobile_money.regularite_mensuelle') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(item, '$.mobile_money.regularite_mensuelle') AS DOUBLE) END ELSE CAST(NULL AS DOUBLE) END AS regularite_mensuelle,
       CASE WHEN json_type(item, '$.mobile_money.ratio_epargne') IS NOT NULL THEN CASE WHEN json_type(item, '$.mobile_money.ratio_epargne') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(item, '$.mobile_money.ratio_epargne') AS DOUBLE) END ELSE 0.0 END AS ratio_epargne,
       CASE WHEN json_type(item, '$.mobile_money.tendance_activite') IS NOT NULL THEN CASE WHEN json_type(item, '$.mobile_money.tendance_activite') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(item, '$.mobile_money.tendance_activite') AS DOUBLE) END ELSE 0.0 END AS tendance_activite,
       CASE WHEN json_type(item, '$.mobile_money.nb_tx_30j') IS NOT NULL THEN CASE WHEN json_type(item, '$.mobile_money.nb_tx_30j') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(item, '$.mobile_money.nb_tx_30j') AS DOUBLE) END ELSE 0.0 END AS nb_tx_30j,
       CASE WHEN json_type(item, '$.mobile_money.nb_tx_90j') IS NOT NULL THEN CASE WHEN json_type(item, '$.mobile_money.nb_tx_90j') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(item, '$.mobile_money.nb_tx_90j') AS DOUBLE) END ELSE 0.0 END AS nb_tx_90j,
       CASE WHEN json_type(item, '$.mobile_money.recence_jours') IS NOT NULL THEN CASE WHEN json_type(item, '$.mobile_money.recence_jours') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(item, '$.mobile_money.recence_jours') AS DOUBLE) END ELSE 30.0 END AS recence_jours,
       CASE WHEN json_type(item, '$.telco.nb_recharges_6m') IS NOT NULL THEN CASE WHEN json_type(item, '$.telco.nb_recharges_6m') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(item, '$.telco.nb_recharges_6m') AS DOUBLE) END ELSE CAST(NULL AS DOUBLE) END AS nb_recharges_6m,
       CASE WHEN json_type(item, '$.telco.regularite_recharge') IS NOT NULL THEN CASE WHEN json_type(item, '$.telco.regularite_recharge') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(item, '$.telco.regularite_recharge') AS DOUBLE) END ELSE CAST(NULL AS DOUBLE) END AS regularite_recharge,
       CASE WHEN json_type(item, '$.telco.jours_actif_30j') IS NOT NULL THEN CASE WHEN json_type(item, '$.telco.jours_actif_30j') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(item, '$.telco.jours_actif_30j') AS DOUBLE) END ELSE CAST(NULL AS DOUBLE) END AS jours_actif_30j,
       CASE WHEN json_type(item, '$.telco.nb_contacts_uniques_30j') IS NOT NULL THEN CASE WHEN json_type(item, '$.telco.nb_contacts_uniques_30j') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(item, '$.telco.nb_contacts_uniques_30j') AS DOUBLE) END ELSE 10.0 END AS nb_contacts_uniques_30j,
       CASE WHEN json_type(item, '$.telco.duree_moy_appel_min') IS NOT NULL THEN CASE WHEN json_type(item, '$.telco.duree_moy_appel_min') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(item, '$.telco.duree_moy_appel_min') AS DOUBLE) END ELSE 2.0 END AS duree_moy_appel_min,
       CASE WHEN json_type(item, '$.telco.a_internet_mobile') IS NOT NULL THEN CASE WHEN json_type(item, '$.telco.a_internet_mobile') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(item, '$.telco.a_internet_mobile') AS DOUBLE) END ELSE 0.0 END AS a_internet_mobile,
       CASE WHEN json_type(item, '$.telco.montant_moy_recharge') IS NOT NULL THEN CASE WHEN json_type(item, '$.telco.montant_moy_recharge') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(item, '$.telco.montant_moy_recharge') AS DOUBLE) END ELSE 1000.0 END AS montant_moy_recharge,
       CASE WHEN json_type(item, '$.profil.age') IS NOT NULL THEN CASE WHEN json_type(item, '$.profil.age') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(item, '$.profil.age') AS DOUBLE) END ELSE CAST(NULL AS DOUBLE) END AS age,
       CASE WHEN json_type(item, '$.profil.anciennete_mois') IS NOT NULL THEN CASE WHEN json_type(item, '$.profil.anciennete_mois') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(item, '$.profil.anciennete_mois') AS DOUBLE) END ELSE CAST(NULL AS DOUBLE) END AS anciennete_mois,
       CASE WHEN json_type(item, '$.profil.a_emprunte_avant') IS NOT NULL THEN CASE WHEN json_type(item, '$.profil.a_emprunte_avant') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(item, '$.profil.a_emprunte_avant') AS DOUBLE) END ELSE 0.0 END AS a_emprunte_avant,
       CASE WHEN json_type(item, '$.profil.region') IS NOT NULL THEN CASE WHEN json_type(item, '$.profil.region') = 'VARCHAR' THEN json_extract_string(item, '$.profil.region') END ELSE 'Dakar' END AS region,
       CASE WHEN json_type(item, '$.profil.operateur') IS NOT NULL THEN CASE WHEN json_type(item, '$.profil.operateur') = 'VARCHAR' THEN json_extract_string(item, '$.profil.operateur') END ELSE 'Orange' END AS operateur,
       CASE WHEN json_type(item, '$.with_explanation') IS NOT NULL THEN CASE WHEN json_type(item, '$.with_explanation') = 'BOOLEAN' THEN CAST(json_extract(item, '$.with_explanation') AS BOOLEAN) END ELSE true END AS with_explanation
FROM it
WHERE decoded AND json_type(item, '$.mobile_money') = 'OBJECT' AND json_type(item, '$.telco') = 'OBJECT'
  AND json_type(item, '$.profil') = 'OBJECT'
