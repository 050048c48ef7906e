-- Counts (non-null amounts) and sums in the trailing 30/90/180 days from 2024-07-01.
WITH tx AS (
  SELECT DISTINCT ON (tx_id) *,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day
  FROM momo_tx
)
SELECT client_id,
       count(*) FILTER (WHERE day >= DATE '2024-07-01' - INTERVAL 30 DAY AND montant_xof IS NOT NULL) AS nb_tx_30j,
       coalesce(sum(montant_xof) FILTER (WHERE day >= DATE '2024-07-01' - INTERVAL 30 DAY), 0.0) AS montant_sum_30j,
       count(*) FILTER (WHERE day >= DATE '2024-07-01' - INTERVAL 90 DAY AND montant_xof IS NOT NULL) AS nb_tx_90j,
       coalesce(sum(montant_xof) FILTER (WHERE day >= DATE '2024-07-01' - INTERVAL 90 DAY), 0.0) AS montant_sum_90j,
       count(*) FILTER (WHERE day >= DATE '2024-07-01' - INTERVAL 180 DAY AND montant_xof IS NOT NULL) AS nb_tx_180j,
       coalesce(sum(montant_xof) FILTER (WHERE day >= DATE '2024-07-01' - INTERVAL 180 DAY), 0.0) AS montant_sum_180j
FROM tx GROUP BY client_id
