-- Approval rate and bad-payer rate among approved per score cut-off.
WITH s AS (SELECT DISTINCT ON (score_id) * FROM model_scores WHERE proba IS NOT NULL AND NOT isnan(proba)),
l AS (SELECT *, row_number() OVER (PARTITION BY model_version, client_id ORDER BY scored_at DESC, score_id DESC) AS rn FROM s),
ev AS (SELECT l.model_version, l.client_id, l.score_id, l.proba, b.bon_payeur, b.region
       FROM l JOIN borrowers b ON l.client_id = b.client_id WHERE rn = 1),
sc AS (SELECT *, CAST(floor(300.0 + 600.0 * proba) AS INTEGER) AS score FROM ev),
cut AS (SELECT CAST(generate_series AS INTEGER) AS cutoff FROM generate_series(400, 850, 50)),
n AS (SELECT model_version, count(*) AS n FROM ev GROUP BY 1)
SELECT n.model_version, cutoff,
       count(sc.score_id) AS approved,
       count(sc.score_id) / any_value(n.n) AS approval_rate,
       count(*) FILTER (WHERE sc.bon_payeur = 0) / nullif(count(sc.score_id), 0) AS bad_rate
FROM n CROSS JOIN cut LEFT JOIN sc ON sc.model_version = n.model_version AND sc.score >= cut.cutoff
GROUP BY 1, 2
