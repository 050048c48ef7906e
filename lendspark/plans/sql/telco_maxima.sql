-- Table-wide telecom maxima.
SELECT CAST(max(nb_contacts_uniques_30j) AS INTEGER) AS max_contacts, CAST(max(nb_recharges_6m) AS INTEGER) AS max_recharges, max(duree_moy_appel_min) AS max_call_min FROM telco_usage
