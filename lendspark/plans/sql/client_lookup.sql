-- Profile and scorability of the clients named in the decision log.
WITH ids AS (SELECT DISTINCT client_id FROM decision_log),
n AS (SELECT client_id, count(DISTINCT tx_id) AS n_tx FROM momo_tx GROUP BY 1)
SELECT ids.client_id, b.client_id IS NOT NULL AS in_borrowers, b.profil, b.region, coalesce(n.n_tx, 0) AS n_tx,
       b.client_id IS NOT NULL AS scorable
FROM ids LEFT JOIN borrowers b ON b.client_id = ids.client_id LEFT JOIN n ON n.client_id = ids.client_id
