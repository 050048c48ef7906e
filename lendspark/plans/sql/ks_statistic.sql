-- Largest gap between good and bad payers' probability CDFs per model version.
WITH s AS (SELECT DISTINCT ON (score_id) * FROM model_scores WHERE proba IS NOT NULL AND NOT isnan(proba)),
l AS (SELECT *, row_number() OVER (PARTITION BY model_version, client_id ORDER BY scored_at DESC, score_id DESC) AS rn FROM s),
ev AS (SELECT l.model_version, l.client_id, l.score_id, l.proba, b.bon_payeur, b.region
       FROM l JOIN borrowers b ON l.client_id = b.client_id WHERE rn = 1),
v AS (SELECT model_version, proba, count(*) FILTER (WHERE bon_payeur = 1) AS pos, count(*) FILTER (WHERE bon_payeur = 0) AS neg FROM ev GROUP BY 1, 2),
t AS (SELECT model_version, count(*) FILTER (WHERE bon_payeur = 1) AS np, count(*) FILTER (WHERE bon_payeur = 0) AS nn FROM ev GROUP BY 1),
c AS (SELECT v.model_version, proba, np, nn,
             abs(sum(pos) OVER w * nn - sum(neg) OVER w * np) AS gap
      FROM v JOIN t USING (model_version)
      WINDOW w AS (PARTITION BY v.model_version ORDER BY proba ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
m AS (SELECT model_version, max(gap) AS mg FROM c GROUP BY 1)
SELECT c.model_version,
       CASE WHEN any_value(np) > 0 AND any_value(nn) > 0 THEN any_value(mg) / (any_value(np) * any_value(nn)) END AS ks,
       CASE WHEN any_value(np) > 0 AND any_value(nn) > 0 THEN min(proba) END AS at_proba
FROM c JOIN m ON c.model_version = m.model_version AND c.gap = m.mg GROUP BY 1
