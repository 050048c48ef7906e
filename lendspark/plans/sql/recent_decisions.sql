-- Eight most recent decisions per dashboard session, newest first.
SELECT session_id, CAST(pos AS INTEGER) AS pos, substr(request_id, 1, 16) AS short_id, score, risk_level, decision, risk_emoji
FROM (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY seq DESC) AS pos FROM decision_log)
WHERE pos <= 8
