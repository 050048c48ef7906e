-- Rows, nulls and distinct non-null values per column of the raw client, transaction and telecom tables.
SELECT 'borrowers' AS table_name, 'client_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE client_id IS NULL) AS nulls, count(DISTINCT client_id) AS distinct_values, count(*) FILTER (WHERE client_id IS NULL) / count(*) AS null_share FROM borrowers
UNION ALL SELECT 'borrowers' AS table_name, 'age' AS column_name, count(*) AS rows, count(*) FILTER (WHERE age IS NULL) AS nulls, count(DISTINCT age) AS distinct_values, count(*) FILTER (WHERE age IS NULL) / count(*) AS null_share FROM borrowers
UNION ALL SELECT 'borrowers' AS table_name, 'region' AS column_name, count(*) AS rows, count(*) FILTER (WHERE region IS NULL) AS nulls, count(DISTINCT region) AS distinct_values, count(*) FILTER (WHERE region IS NULL) / count(*) AS null_share FROM borrowers
UNION ALL SELECT 'borrowers' AS table_name, 'operateur' AS column_name, count(*) AS rows, count(*) FILTER (WHERE operateur IS NULL) AS nulls, count(DISTINCT operateur) AS distinct_values, count(*) FILTER (WHERE operateur IS NULL) / count(*) AS null_share FROM borrowers
UNION ALL SELECT 'borrowers' AS table_name, 'profil' AS column_name, count(*) AS rows, count(*) FILTER (WHERE profil IS NULL) AS nulls, count(DISTINCT profil) AS distinct_values, count(*) FILTER (WHERE profil IS NULL) / count(*) AS null_share FROM borrowers
UNION ALL SELECT 'borrowers' AS table_name, 'anciennete_mois' AS column_name, count(*) AS rows, count(*) FILTER (WHERE anciennete_mois IS NULL) AS nulls, count(DISTINCT anciennete_mois) AS distinct_values, count(*) FILTER (WHERE anciennete_mois IS NULL) / count(*) AS null_share FROM borrowers
UNION ALL SELECT 'borrowers' AS table_name, 'a_emprunte_avant' AS column_name, count(*) AS rows, count(*) FILTER (WHERE a_emprunte_avant IS NULL) AS nulls, count(DISTINCT a_emprunte_avant) AS distinct_values, count(*) FILTER (WHERE a_emprunte_avant IS NULL) / count(*) AS null_share FROM borrowers
UNION ALL SELECT 'borrowers' AS table_name, 'defaut_historique' AS column_name, count(*) AS rows, count(*) FILTER (WHERE defaut_historique IS NULL) AS nulls, count(DISTINCT defaut_historique) AS distinct_values, count(*) FILTER (WHERE defaut_historique IS NULL) / count(*) AS null_share FROM borrowers
UNION ALL SELECT 'borrowers' AS table_name, 'bon_payeur' AS column_name, count(*) AS rows, count(*) FILTER (WHERE bon_payeur IS NULL) AS nulls, count(DISTINCT bon_payeur) AS distinct_values, count(*) FILTER (WHERE bon_payeur IS NULL) / count(*) AS null_share FROM borrowers
UNION ALL SELECT 'momo_tx' AS table_name, 'tx_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tx_id IS NULL) AS nulls, count(DISTINCT tx_id) AS distinct_values, count(*) FILTER (WHERE tx_id IS NULL) / count(*) AS null_share FROM momo_tx
UNION ALL SELECT 'momo_tx' AS table_name, 'client_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE client_id IS NULL) AS nulls, count(DISTINCT client_id) AS distinct_values, count(*) FILTER (WHERE client_id IS NULL) / count(*) AS null_share FROM momo_tx
UNION ALL SELECT 'momo_tx' AS table_name, 'date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE date IS NULL) AS nulls, count(DISTINCT date) AS distinct_values, count(*) FILTER (WHERE date IS NULL) / count(*) AS null_share FROM momo_tx
UNION ALL SELECT 'momo_tx' AS table_name, 'heure' AS column_name, count(*) AS rows, count(*) FILTER (WHERE heure IS NULL) AS nulls, count(DISTINCT heure) AS distinct_values, count(*) FILTER (WHERE heure IS NULL) / count(*) AS null_share FROM momo_tx
UNION ALL SELECT 'momo_tx' AS table_name, 'type_tx' AS column_name, count(*) AS rows, count(*) FILTER (WHERE type_tx IS NULL) AS nulls, count(DISTINCT type_tx) AS distinct_values, count(*) FILTER (WHERE type_tx IS NULL) / count(*) AS null_share FROM momo_tx
UNION ALL SELECT 'momo_tx' AS table_name, 'montant_xof' AS column_name, count(*) AS rows, count(*) FILTER (WHERE montant_xof IS NULL) AS nulls, count(DISTINCT montant_xof) AS distinct_values, count(*) FILTER (WHERE montant_xof IS NULL) / count(*) AS null_share FROM momo_tx
UNION ALL SELECT 'momo_tx' AS table_name, 'operateur' AS column_name, count(*) AS rows, count(*) FILTER (WHERE operateur IS NULL) AS nulls, count(DISTINCT operateur) AS distinct_values, count(*) FILTER (WHERE operateur IS NULL) / count(*) AS null_share FROM momo_tx
UNION ALL SELECT 'momo_tx' AS table_name, 'region' AS column_name, count(*) AS rows, count(*) FILTER (WHERE region IS NULL) AS nulls, count(DISTINCT region) AS distinct_values, count(*) FILTER (WHERE region IS NULL) / count(*) AS null_share FROM momo_tx
UNION ALL SELECT 'momo_tx' AS table_name, 'recu_le' AS column_name, count(*) AS rows, count(*) FILTER (WHERE recu_le IS NULL) AS nulls, count(DISTINCT recu_le) AS distinct_values, count(*) FILTER (WHERE recu_le IS NULL) / count(*) AS null_share FROM momo_tx
UNION ALL SELECT 'telco_usage' AS table_name, 'client_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE client_id IS NULL) AS nulls, count(DISTINCT client_id) AS distinct_values, count(*) FILTER (WHERE client_id IS NULL) / count(*) AS null_share FROM telco_usage
UNION ALL SELECT 'telco_usage' AS table_name, 'nb_recharges_6m' AS column_name, count(*) AS rows, count(*) FILTER (WHERE nb_recharges_6m IS NULL) AS nulls, count(DISTINCT nb_recharges_6m) AS distinct_values, count(*) FILTER (WHERE nb_recharges_6m IS NULL) / count(*) AS null_share FROM telco_usage
UNION ALL SELECT 'telco_usage' AS table_name, 'montant_moy_recharge' AS column_name, count(*) AS rows, count(*) FILTER (WHERE montant_moy_recharge IS NULL) AS nulls, count(DISTINCT montant_moy_recharge) AS distinct_values, count(*) FILTER (WHERE montant_moy_recharge IS NULL) / count(*) AS null_share FROM telco_usage
UNION ALL SELECT 'telco_usage' AS table_name, 'regularite_recharge' AS column_name, count(*) AS rows, count(*) FILTER (WHERE regularite_recharge IS NULL) AS nulls, count(DISTINCT regularite_recharge) AS distinct_values, count(*) FILTER (WHERE regularite_recharge IS NULL) / count(*) AS null_share FROM telco_usage
UNION ALL SELECT 'telco_usage' AS table_name, 'nb_contacts_uniques_30j' AS column_name, count(*) AS rows, count(*) FILTER (WHERE nb_contacts_uniques_30j IS NULL) AS nulls, count(DISTINCT nb_contacts_uniques_30j) AS distinct_values, count(*) FILTER (WHERE nb_contacts_uniques_30j IS NULL) / count(*) AS null_share FROM telco_usage
UNION ALL SELECT 'telco_usage' AS table_name, 'duree_moy_appel_min' AS column_name, count(*) AS rows, count(*) FILTER (WHERE duree_moy_appel_min IS NULL) AS nulls, count(DISTINCT duree_moy_appel_min) AS distinct_values, count(*) FILTER (WHERE duree_moy_appel_min IS NULL) / count(*) AS null_share FROM telco_usage
UNION ALL SELECT 'telco_usage' AS table_name, 'jours_actif_30j' AS column_name, count(*) AS rows, count(*) FILTER (WHERE jours_actif_30j IS NULL) AS nulls, count(DISTINCT jours_actif_30j) AS distinct_values, count(*) FILTER (WHERE jours_actif_30j IS NULL) / count(*) AS null_share FROM telco_usage
UNION ALL SELECT 'telco_usage' AS table_name, 'a_internet_mobile' AS column_name, count(*) AS rows, count(*) FILTER (WHERE a_internet_mobile IS NULL) AS nulls, count(DISTINCT a_internet_mobile) AS distinct_values, count(*) FILTER (WHERE a_internet_mobile IS NULL) / count(*) AS null_share FROM telco_usage
