-- Exact median and sample std of the hour of day per client.
WITH tx AS (
  SELECT DISTINCT ON (tx_id) *,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day
  FROM momo_tx
)
SELECT client_id,
       coalesce(median(CAST(heure AS DOUBLE)), 0.0) AS heure_mediane,
       coalesce(stddev_samp(heure), 0.0) AS heure_std
FROM tx GROUP BY client_id
