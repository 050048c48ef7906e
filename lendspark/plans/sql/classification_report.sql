-- Per-class precision, recall, F1 and support with accuracy and averages.
WITH s AS (SELECT DISTINCT ON (score_id) * FROM model_scores WHERE proba IS NOT NULL AND NOT isnan(proba)),
l AS (SELECT *, row_number() OVER (PARTITION BY model_version, client_id ORDER BY scored_at DESC, score_id DESC) AS rn FROM s),
ev AS (SELECT l.model_version, l.client_id, l.score_id, l.proba, b.bon_payeur, b.region
       FROM l JOIN borrowers b ON l.client_id = b.client_id WHERE rn = 1),
cm AS (SELECT model_version,
              count(*) FILTER (WHERE bon_payeur = 0 AND proba < 0.5) AS tn,
              count(*) FILTER (WHERE bon_payeur = 0 AND proba >= 0.5) AS fp,
              count(*) FILTER (WHERE bon_payeur = 1 AND proba < 0.5) AS fn,
              count(*) FILTER (WHERE bon_payeur = 1 AND proba >= 0.5) AS tp
       FROM ev GROUP BY 1),
c AS (SELECT model_version, tn, fp, fn, tp, tn + fp + fn + tp AS n,
             coalesce(tn / nullif(tn + fn, 0), 0.0) AS p0, coalesce(tn / nullif(tn + fp, 0), 0.0) AS r0, tn + fp AS s0,
             coalesce(tp / nullif(tp + fp, 0), 0.0) AS p1, coalesce(tp / nullif(tp + fn, 0), 0.0) AS r1, tp + fn AS s1
      FROM cm),
f AS (SELECT *, coalesce(2.0 * p0 * r0 / nullif(p0 + r0, 0), 0.0) AS f0, coalesce(2.0 * p1 * r1 / nullif(p1 + r1, 0), 0.0) AS f1,
             coalesce(s0 / nullif(n, 0), 0.0) AS w0, coalesce(s1 / nullif(n, 0), 0.0) AS w1 FROM c)
SELECT model_version, '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM f
UNION ALL SELECT model_version, '1', p1, r1, f1, s1 FROM f
UNION ALL SELECT model_version, 'accuracy', NULL, NULL, coalesce((tn + tp) / nullif(n, 0), 0.0), n FROM f
UNION ALL SELECT model_version, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM f
UNION ALL SELECT model_version, 'weighted avg', p0 * w0 + p1 * w1, r0 * w0 + r1 * w1, f0 * w0 + f1 * w1, n FROM f
