-- Confusion counts at threshold 0.5 per model version.
WITH s AS (SELECT DISTINCT ON (score_id) * FROM model_scores WHERE proba IS NOT NULL AND NOT isnan(proba)),
l AS (SELECT *, row_number() OVER (PARTITION BY model_version, client_id ORDER BY scored_at DESC, score_id DESC) AS rn FROM s),
ev AS (SELECT l.model_version, l.client_id, l.score_id, l.proba, b.bon_payeur, b.region
       FROM l JOIN borrowers b ON l.client_id = b.client_id WHERE rn = 1),
cm AS (SELECT model_version,
              count(*) FILTER (WHERE bon_payeur = 0 AND proba < 0.5) AS tn,
              count(*) FILTER (WHERE bon_payeur = 0 AND proba >= 0.5) AS fp,
              count(*) FILTER (WHERE bon_payeur = 1 AND proba < 0.5) AS fn,
              count(*) FILTER (WHERE bon_payeur = 1 AND proba >= 0.5) AS tp
       FROM ev GROUP BY 1)
SELECT * FROM cm
