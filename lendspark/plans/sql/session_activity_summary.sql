-- Per dashboard session: events, distinct requests, approvals, refusals and active period.
SELECT session_id, count(*) AS events, count(DISTINCT request_id) AS requests,
       count(*) FILTER (WHERE decision = 'APPROUVÉ') AS approved, count(*) FILTER (WHERE decision = 'REFUSÉ') AS refused,
       min(logged_at) AS first_at, max(logged_at) AS last_at,
       count(*) FILTER (WHERE decision = 'APPROUVÉ') / count(*) AS approval_rate
FROM decision_log GROUP BY 1
