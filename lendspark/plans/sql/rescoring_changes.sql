-- Band migration of clients scored by both the previous and the newest version.
WITH b AS (SELECT client_id, CASE WHEN (proba IS NULL OR isnan(proba) OR proba < 0 OR proba > 1) OR (attributions IS NULL OR len(attributions) <> 39) THEN 0 ELSE CAST(floor(300.0 + 600.0 * proba) AS INTEGER) END AS sc FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY scored_at DESC, score_id DESC) AS rn
  FROM (SELECT DISTINCT ON (score_id) * FROM model_scores WHERE model_version = 'gbt-2024.05')) WHERE rn = 1)),
a AS (SELECT client_id, CASE WHEN (proba IS NULL OR isnan(proba) OR proba < 0 OR proba > 1) OR (attributions IS NULL OR len(attributions) <> 39) THEN 0 ELSE CAST(floor(300.0 + 600.0 * proba) AS INTEGER) END AS sc FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY scored_at DESC, score_id DESC) AS rn
  FROM (SELECT DISTINCT ON (score_id) * FROM model_scores WHERE model_version = 'gbt-2024.06-cal')) WHERE rn = 1))
SELECT CASE WHEN b.sc >= 700 THEN 'faible' WHEN b.sc >= 550 THEN 'modéré' WHEN b.sc >= 400 THEN 'élevé' ELSE 'très élevé' END AS from_level, CASE WHEN a.sc >= 700 THEN 'faible' WHEN a.sc >= 550 THEN 'modéré' WHEN a.sc >= 400 THEN 'élevé' ELSE 'très élevé' END AS to_level, count(*) AS clients
FROM b JOIN a USING (client_id) GROUP BY 1, 2
