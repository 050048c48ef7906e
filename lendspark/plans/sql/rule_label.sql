-- Bounds of the noisy good-payer rule and whether the stored label fits them.
WITH p AS (
  SELECT client_id, bon_payeur,
         CAST(CASE profil WHEN 'stable_formel' THEN 3 WHEN 'stable_informel' THEN 2 WHEN 'irrégulier' THEN 1 ELSE 0 END
              - CASE WHEN defaut_historique = 1 THEN 3 ELSE 0 END
              + CASE WHEN anciennete_mois > 24 THEN 1 ELSE 0 END
              + CASE WHEN a_emprunte_avant = 1 THEN 1 ELSE 0 END AS INTEGER) AS points
  FROM borrowers
)
SELECT client_id, points,
       CAST(points - 1 >= 3 AS INTEGER) AS label_low, CAST(points + 1 >= 3 AS INTEGER) AS label_high, bon_payeur,
       coalesce(bon_payeur BETWEEN CAST(points - 1 >= 3 AS INTEGER) AND CAST(points + 1 >= 3 AS INTEGER), false) AS consistent
FROM p
