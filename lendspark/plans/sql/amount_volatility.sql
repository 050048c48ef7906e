-- Coefficient of variation of amounts per client, half-even at 4 places.
WITH tx AS (
  SELECT DISTINCT ON (tx_id) *,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day
  FROM momo_tx
)
SELECT client_id,
       coalesce(round_even(stddev_samp(montant_xof) / nullif(avg(montant_xof), 0) * 10000.0, 0) / 10000.0 + 0.0, 0.0)
         AS volatilite_montant
FROM tx GROUP BY client_id
