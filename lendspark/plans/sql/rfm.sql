-- Recency, frequency and monetary total per client as of 2024-07-01.
WITH tx AS (
  SELECT DISTINCT ON (tx_id) *,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day
  FROM momo_tx
)
SELECT client_id,
       CAST(DATE '2024-07-01' - max(day) AS INTEGER) AS recence_jours,
       count(*) AS nb_transactions_total,
       coalesce(sum(montant_xof), 0.0) AS montant_total_xof
FROM tx GROUP BY client_id
