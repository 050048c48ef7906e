-- Share of rows with an hour from 8 to 18 inclusive per client.
WITH tx AS (
  SELECT DISTINCT ON (tx_id) *,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day
  FROM momo_tx
)
SELECT client_id,
       round_even(CAST(count(*) FILTER (WHERE heure BETWEEN 8 AND 18) AS DOUBLE) / count(*) * 10000.0, 0) / 10000.0 + 0.0
         AS ratio_tx_heures_ouvrables
FROM tx GROUP BY client_id
