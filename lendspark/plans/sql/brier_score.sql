-- Mean squared probability error per model version.
WITH s AS (SELECT DISTINCT ON (score_id) * FROM model_scores WHERE proba IS NOT NULL AND NOT isnan(proba)),
l AS (SELECT *, row_number() OVER (PARTITION BY model_version, client_id ORDER BY scored_at DESC, score_id DESC) AS rn FROM s),
ev AS (SELECT l.model_version, l.client_id, l.score_id, l.proba, b.bon_payeur, b.region
       FROM l JOIN borrowers b ON l.client_id = b.client_id WHERE rn = 1)
SELECT model_version, count(*) AS n_rows, avg(power(proba - bon_payeur, 2)) AS brier FROM ev GROUP BY 1
