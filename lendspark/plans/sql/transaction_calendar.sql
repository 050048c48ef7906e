-- Day and month of each distinct transaction.
WITH tx AS (
  SELECT DISTINCT ON (tx_id) *,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day
  FROM momo_tx
)
SELECT tx_id, client_id, day AS date, CAST(date_trunc('month', day) AS DATE) AS mois FROM tx
