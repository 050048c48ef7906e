-- Exact ROC AUC per model version and urbanisation tier.
WITH s AS (SELECT DISTINCT ON (score_id) * FROM model_scores WHERE proba IS NOT NULL AND NOT isnan(proba)),
l AS (SELECT *, row_number() OVER (PARTITION BY model_version, client_id ORDER BY scored_at DESC, score_id DESC) AS rn FROM s),
ev AS (SELECT l.model_version, l.client_id, l.score_id, l.proba, b.bon_payeur, b.region
       FROM l JOIN borrowers b ON l.client_id = b.client_id WHERE rn = 1),
seg AS (SELECT *, CAST(CASE region WHEN 'Dakar' THEN 3 WHEN 'Thiès' THEN 2 WHEN 'Saint-Louis' THEN 2 WHEN 'Kaolack' THEN 1 WHEN 'Ziguinchor' THEN 1 WHEN 'Diourbel' THEN 1 WHEN 'Tambacounda' THEN 0 WHEN 'Kolda' THEN 0 ELSE 1 END AS INTEGER) AS seg FROM ev),
r AS (SELECT *, rank() OVER (PARTITION BY model_version, seg ORDER BY proba) + (count(*) OVER (PARTITION BY model_version, seg, proba) - 1) / 2.0 AS ar FROM seg),
a AS (SELECT model_version, seg, count(*) FILTER (WHERE bon_payeur = 1) AS n_pos, count(*) FILTER (WHERE bon_payeur = 0) AS n_neg,
             sum(ar) FILTER (WHERE bon_payeur = 1) AS rs FROM r GROUP BY 1, 2)
SELECT model_version, seg AS tier_urbain, n_pos, n_neg, CASE WHEN n_pos > 0 AND n_neg > 0 THEN (rs - n_pos * (n_pos + 1) / 2.0) / (n_pos * n_neg) END AS auc FROM a
