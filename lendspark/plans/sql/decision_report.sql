-- Gauge position, band colour, decision class and loan limit in thousands per logged decision.
SELECT event_id,
       CAST(trunc((score - 300) / 600.0 * 100.0) AS INTEGER) AS gauge_pct,
       CASE WHEN score >= 700 THEN 'green' WHEN score >= 550 THEN 'yellow' WHEN score >= 400 THEN 'orange' ELSE 'red' END AS colour,
       CASE WHEN contains(decision, 'APPROUVÉ') THEN 'approved' WHEN contains(decision, 'RÉVISION') THEN 'review' ELSE 'refused' END
         AS decision_class,
       CAST(CASE WHEN score >= 700 THEN 500 WHEN score >= 550 THEN 200 WHEN score >= 400 THEN 75 ELSE 0 END AS INTEGER) AS limit_k
FROM decision_log
