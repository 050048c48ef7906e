-- Good-payer share per profile and urbanisation tier.
SELECT profil, CAST(CASE region WHEN 'Dakar' THEN 3 WHEN 'Thiès' THEN 2 WHEN 'Saint-Louis' THEN 2 WHEN 'Kaolack' THEN 1 WHEN 'Ziguinchor' THEN 1 WHEN 'Diourbel' THEN 1 WHEN 'Tambacounda' THEN 0 WHEN 'Kolda' THEN 0 ELSE 1 END AS INTEGER) AS tier_urbain, count(*) AS clients, count(*) FILTER (WHERE bon_payeur = 1) AS good,
       count(*) FILTER (WHERE bon_payeur = 1) / count(*) AS rate
FROM borrowers GROUP BY 1, 2
