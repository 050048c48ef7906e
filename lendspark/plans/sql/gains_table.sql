-- Cumulative capture of good payers per decile of rows ranked by probability.
WITH s AS (SELECT DISTINCT ON (score_id) * FROM model_scores WHERE proba IS NOT NULL AND NOT isnan(proba)),
l AS (SELECT *, row_number() OVER (PARTITION BY model_version, client_id ORDER BY scored_at DESC, score_id DESC) AS rn FROM s),
ev AS (SELECT l.model_version, l.client_id, l.score_id, l.proba, b.bon_payeur, b.region
       FROM l JOIN borrowers b ON l.client_id = b.client_id WHERE rn = 1),
r AS (SELECT *, row_number() OVER (PARTITION BY model_version ORDER BY proba DESC, client_id ASC) AS rk,
             count(*) OVER (PARTITION BY model_version) AS n_all,
             count(*) FILTER (WHERE bon_payeur = 1) OVER (PARTITION BY model_version) AS g_all FROM ev),
d AS (SELECT model_version, CAST(ceil(10.0 * rk / n_all) AS INTEGER) AS decile, count(*) AS n,
             count(*) FILTER (WHERE bon_payeur = 1) AS good, any_value(g_all) AS g_all FROM r GROUP BY 1, 2)
SELECT model_version, decile, n, good,
       sum(good) OVER (PARTITION BY model_version ORDER BY decile) / nullif(g_all, 0) AS cum_capture
FROM d
