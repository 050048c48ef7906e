-- Safe failed results for unusable stored scores; usable ones keep score, band and five factors.
WITH s AS (SELECT DISTINCT ON (score_id) * FROM model_scores),
o AS (SELECT *, (proba IS NULL OR isnan(proba) OR proba < 0 OR proba > 1) OR (attributions IS NULL OR len(attributions) <> 39) AS failed FROM s),
q AS (SELECT *, CASE WHEN failed THEN 0 ELSE CAST(floor(300.0 + 600.0 * proba) AS INTEGER) END AS score,
             CASE WHEN failed THEN 0.0 ELSE proba END AS p, CASE WHEN (proba IS NULL OR isnan(proba) OR proba < 0 OR proba > 1) AND (attributions IS NULL OR len(attributions) <> 39) THEN 'probabilité inutilisable; attributions inutilisables' WHEN (proba IS NULL OR isnan(proba) OR proba < 0 OR proba > 1) THEN 'probabilité inutilisable' WHEN (attributions IS NULL OR len(attributions) <> 39) THEN 'attributions inutilisables' END AS error FROM o),
band AS (SELECT *, CASE WHEN score >= 700 THEN 'faible' WHEN score >= 550 THEN 'modéré' WHEN score >= 400 THEN 'élevé' ELSE 'très élevé' END AS risk_level,
       CASE WHEN score >= 700 THEN '🟢' WHEN score >= 550 THEN '🟡' WHEN score >= 400 THEN '🟠' ELSE '🔴' END AS risk_emoji,
       CAST(CASE WHEN score >= 700 THEN 500000 WHEN score >= 550 THEN 200000 WHEN score >= 400 THEN 75000 ELSE 0 END AS INTEGER) AS montant_max_xof,
       CAST(CASE WHEN score >= 700 THEN 12 WHEN score >= 550 THEN 6 WHEN score >= 400 THEN 3 ELSE 0 END AS INTEGER) AS duree_max_mois,
       CASE WHEN score >= 700 THEN 'APPROUVÉ' WHEN score >= 400 THEN 'RÉVISION MANUELLE' ELSE 'REFUSÉ' END AS decision FROM q)
SELECT score_id, failed, CASE WHEN (proba IS NULL OR isnan(proba) OR proba < 0 OR proba > 1) AND (attributions IS NULL OR len(attributions) <> 39) THEN 'probabilité inutilisable; attributions inutilisables' WHEN (proba IS NULL OR isnan(proba) OR proba < 0 OR proba > 1) THEN 'probabilité inutilisable' WHEN (attributions IS NULL OR len(attributions) <> 39) THEN 'attributions inutilisables' END AS error, p AS proba, score, risk_level, risk_emoji, decision,
       CAST(CASE WHEN failed THEN 0 ELSE 5 END AS INTEGER) AS n_factors
FROM band
