-- Clients and total maximum loan per urbanisation tier and band under the newest version.
WITH a AS (SELECT client_id, CASE WHEN (proba IS NULL OR isnan(proba) OR proba < 0 OR proba > 1) OR (attributions IS NULL OR len(attributions) <> 39) THEN 0 ELSE CAST(floor(300.0 + 600.0 * proba) AS INTEGER) END AS sc FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY scored_at DESC, score_id DESC) AS rn
  FROM (SELECT DISTINCT ON (score_id) * FROM model_scores WHERE model_version = 'gbt-2024.06-cal')) WHERE rn = 1)),
j AS (SELECT CAST(CASE region WHEN 'Dakar' THEN 3 WHEN 'Thiès' THEN 2 WHEN 'Saint-Louis' THEN 2 WHEN 'Kaolack' THEN 1
                     WHEN 'Ziguinchor' THEN 1 WHEN 'Diourbel' THEN 1 WHEN 'Tambacounda' THEN 0 WHEN 'Kolda' THEN 0
                     ELSE 1 END AS INTEGER) AS tier_urbain, sc FROM borrowers JOIN a USING (client_id))
SELECT tier_urbain, CASE WHEN sc >= 700 THEN 'faible' WHEN sc >= 550 THEN 'modéré' WHEN sc >= 400 THEN 'élevé' ELSE 'très élevé' END AS risk_level, count(*) AS clients,
       CAST(sum(CASE WHEN sc >= 700 THEN 500000 WHEN sc >= 550 THEN 200000 WHEN sc >= 400 THEN 75000 ELSE 0 END) AS BIGINT) AS exposure
FROM j GROUP BY 1, 2
