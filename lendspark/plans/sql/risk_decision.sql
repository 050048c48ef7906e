-- Band, limits and decision of each logged score, and whether they match the log.
WITH d AS (SELECT event_id, score, risk_level AS l0, risk_emoji AS e0, decision AS d0 FROM decision_log),
b AS (SELECT *, CASE WHEN score >= 700 THEN 'faible' WHEN score >= 550 THEN 'modéré' WHEN score >= 400 THEN 'élevé' ELSE 'très élevé' END AS risk_level,
       CASE WHEN score >= 700 THEN '🟢' WHEN score >= 550 THEN '🟡' WHEN score >= 400 THEN '🟠' ELSE '🔴' END AS risk_emoji,
       CAST(CASE WHEN score >= 700 THEN 500000 WHEN score >= 550 THEN 200000 WHEN score >= 400 THEN 75000 ELSE 0 END AS INTEGER) AS montant_max_xof,
       CAST(CASE WHEN score >= 700 THEN 12 WHEN score >= 550 THEN 6 WHEN score >= 400 THEN 3 ELSE 0 END AS INTEGER) AS duree_max_mois,
       CASE WHEN score >= 700 THEN 'APPROUVÉ' WHEN score >= 400 THEN 'RÉVISION MANUELLE' ELSE 'REFUSÉ' END AS decision FROM d)
SELECT event_id, score, risk_level, risk_emoji, montant_max_xof, duree_max_mois, decision,
       coalesce(risk_level = l0 AND risk_emoji = e0 AND decision = d0, false) AS matches_log
FROM b
