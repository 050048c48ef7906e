-- Rows per client and month of a valid ISO day.
WITH tx AS (
  SELECT DISTINCT ON (tx_id) *,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day
  FROM momo_tx
)
SELECT client_id, CAST(date_trunc('month', day) AS DATE) AS mois, count(*) AS nb_tx_mois
FROM tx WHERE day IS NOT NULL GROUP BY 1, 2
