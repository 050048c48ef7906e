-- AUC and Brier (half-even, 4 places), confusion counts and rows per model version.
WITH s AS (SELECT DISTINCT ON (score_id) * FROM model_scores WHERE proba IS NOT NULL AND NOT isnan(proba)),
l AS (SELECT *, row_number() OVER (PARTITION BY model_version, client_id ORDER BY scored_at DESC, score_id DESC) AS rn FROM s),
ev AS (SELECT l.model_version, l.client_id, l.score_id, l.proba, b.bon_payeur, b.region
       FROM l JOIN borrowers b ON l.client_id = b.client_id WHERE rn = 1),
seg AS (SELECT *, 0 AS seg FROM ev),
r AS (SELECT *, rank() OVER (PARTITION BY model_version, seg ORDER BY proba) + (count(*) OVER (PARTITION BY model_version, seg, proba) - 1) / 2.0 AS ar FROM seg),
a AS (SELECT model_version, seg, count(*) FILTER (WHERE bon_payeur = 1) AS n_pos, count(*) FILTER (WHERE bon_payeur = 0) AS n_neg,
             sum(ar) FILTER (WHERE bon_payeur = 1) AS rs FROM r GROUP BY 1, 2),
cm AS (SELECT model_version,
              count(*) FILTER (WHERE bon_payeur = 0 AND proba < 0.5) AS tn,
              count(*) FILTER (WHERE bon_payeur = 0 AND proba >= 0.5) AS fp,
              count(*) FILTER (WHERE bon_payeur = 1 AND proba < 0.5) AS fn,
              count(*) FILTER (WHERE bon_payeur = 1 AND proba >= 0.5) AS tp
       FROM ev GROUP BY 1)
SELECT a.model_version,
       round_even((rs - n_pos * (n_pos + 1) / 2.0) / (n_pos * n_neg) * 10000.0, 0) / 10000.0 + 0.0 AS auc_roc,
       round_even(b.brier * 10000.0, 0) / 10000.0 + 0.0 AS brier_score, tn, fp, fn, tp, b.n_rows
FROM a JOIN (SELECT model_version, avg(power(proba - bon_payeur, 2)) AS brier, count(*) AS n_rows FROM ev GROUP BY 1) b USING (model_version)
JOIN cm USING (model_version)
