-- 300-900 score of each distinct stored probability.
SELECT DISTINCT ON (score_id) score_id, proba,
       CASE WHEN proba IS NULL OR isnan(proba) THEN NULL ELSE CAST(floor(300.0 + 600.0 * proba) AS INTEGER) END AS score
FROM model_scores
