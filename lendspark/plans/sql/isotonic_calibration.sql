-- Isotonic (least-squares, non-decreasing) fit of the label on the probability per version:
-- at the i-th distinct probability the fit is max over j <= i of min over k >= i of the mean label
-- of the block j..k (an exact characterisation of isotonic regression).
WITH s AS (SELECT DISTINCT ON (score_id) * FROM model_scores WHERE proba IS NOT NULL AND NOT isnan(proba)),
l AS (SELECT *, row_number() OVER (PARTITION BY model_version, client_id ORDER BY scored_at DESC, score_id DESC) AS rn FROM s),
ev AS (SELECT l.model_version, l.client_id, l.score_id, l.proba, b.bon_payeur, b.region
       FROM l JOIN borrowers b ON l.client_id = b.client_id WHERE rn = 1),
g AS (SELECT model_version, proba, CAST(sum(bon_payeur) AS DOUBLE) AS s, count(*) AS n FROM ev GROUP BY 1, 2),
c AS (SELECT *, row_number() OVER w AS i, sum(s) OVER w AS cs, sum(n) OVER w AS cn FROM g
      WINDOW w AS (PARTITION BY model_version ORDER BY proba ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
blocks AS (
  SELECT ci.model_version, ci.i, cj.i AS j, min((ck.cs - (cj.cs - cj.s)) / (ck.cn - (cj.cn - cj.n))) AS mn
  FROM c ci JOIN c cj ON cj.model_version = ci.model_version AND cj.i <= ci.i
            JOIN c ck ON ck.model_version = ci.model_version AND ck.i >= ci.i
  GROUP BY 1, 2, 3),
f AS (SELECT model_version, i, max(mn) AS fit FROM blocks GROUP BY 1, 2)
SELECT ev.model_version, ev.client_id, ev.proba, f.fit AS calibrated
FROM ev JOIN c ON c.model_version = ev.model_version AND c.proba = ev.proba
        JOIN f ON f.model_version = c.model_version AND f.i = c.i
