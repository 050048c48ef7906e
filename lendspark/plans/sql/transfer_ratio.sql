-- Received transfers over sent plus received, by count, per client.
WITH tx AS (
  SELECT DISTINCT ON (tx_id) *,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day
  FROM momo_tx
),
c AS (SELECT client_id,
             CAST(count(*) FILTER (WHERE type_tx = 'transfert_reçu') AS DOUBLE) AS r,
             CAST(count(*) FILTER (WHERE type_tx = 'transfert_envoi') AS DOUBLE) AS s
      FROM tx GROUP BY client_id)
SELECT client_id, round_even(r / (s + r + 1e-9) * 10000.0, 0) / 10000.0 + 0.0 AS ratio_transferts FROM c
