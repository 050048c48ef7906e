-- The six profile features per client.
WITH cl AS (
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
SELECT client_id, age, anciennete_mois, log_anciennete, a_emprunte_avant, tier_urbain, score_operateur FROM cl
