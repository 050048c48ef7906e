-- References to clients absent from borrowers, with near matches after trim and lower-case.
SELECT 'momo_tx' AS table_name, coalesce(sum(n), 0)::BIGINT AS orphan_rows, count(*) AS orphan_ids,
       count(*) FILTER (WHERE lower(trim(client_id)) IN (SELECT lower(trim(client_id)) FROM borrowers)) AS near_match_ids
FROM (SELECT client_id, count(*) AS n FROM momo_tx WHERE client_id NOT IN (SELECT client_id FROM borrowers) OR client_id IS NULL GROUP BY 1)
UNION ALL SELECT 'telco_usage' AS table_name, coalesce(sum(n), 0)::BIGINT AS orphan_rows, count(*) AS orphan_ids,
       count(*) FILTER (WHERE lower(trim(client_id)) IN (SELECT lower(trim(client_id)) FROM borrowers)) AS near_match_ids
FROM (SELECT client_id, count(*) AS n FROM telco_usage WHERE client_id NOT IN (SELECT client_id FROM borrowers) OR client_id IS NULL GROUP BY 1)
UNION ALL SELECT 'model_scores' AS table_name, coalesce(sum(n), 0)::BIGINT AS orphan_rows, count(*) AS orphan_ids,
       count(*) FILTER (WHERE lower(trim(client_id)) IN (SELECT lower(trim(client_id)) FROM borrowers)) AS near_match_ids
FROM (SELECT client_id, count(*) AS n FROM model_scores WHERE client_id NOT IN (SELECT client_id FROM borrowers) OR client_id IS NULL GROUP BY 1)
UNION ALL SELECT 'decision_log' AS table_name, coalesce(sum(n), 0)::BIGINT AS orphan_rows, count(*) AS orphan_ids,
       count(*) FILTER (WHERE lower(trim(client_id)) IN (SELECT lower(trim(client_id)) FROM borrowers)) AS near_match_ids
FROM (SELECT client_id, count(*) AS n FROM decision_log WHERE client_id NOT IN (SELECT client_id FROM borrowers) OR client_id IS NULL GROUP BY 1)
