-- RFM and trailing windows at each month end from 2023-01-31 to 2024-06-30, rows dated up to that day.
WITH tx AS (
  SELECT DISTINCT ON (tx_id) *,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day
  FROM momo_tx
),
snap AS (SELECT unnest([DATE '2023-01-31', DATE '2023-02-28', DATE '2023-03-31', DATE '2023-04-30', DATE '2023-05-31', DATE '2023-06-30', DATE '2023-07-31', DATE '2023-08-31', DATE '2023-09-30', DATE '2023-10-31', DATE '2023-11-30', DATE '2023-12-31', DATE '2024-01-31', DATE '2024-02-29', DATE '2024-03-31', DATE '2024-04-30', DATE '2024-05-31', DATE '2024-06-30']) AS s)
SELECT s AS snapshot, client_id, CAST(s + 1 - max(day) AS INTEGER) AS recence_jours, count(*) AS nb_transactions_total,
       coalesce(sum(montant_xof), 0.0) AS montant_total_xof,
       count(montant_xof) FILTER (WHERE day >= s + 1 - 30) AS nb_tx_30j, coalesce(sum(montant_xof) FILTER (WHERE day >= s + 1 - 30), 0.0) AS montant_sum_30j, count(montant_xof) FILTER (WHERE day >= s + 1 - 90) AS nb_tx_90j, coalesce(sum(montant_xof) FILTER (WHERE day >= s + 1 - 90), 0.0) AS montant_sum_90j, count(montant_xof) FILTER (WHERE day >= s + 1 - 180) AS nb_tx_180j, coalesce(sum(montant_xof) FILTER (WHERE day >= s + 1 - 180), 0.0) AS montant_sum_180j
FROM snap JOIN tx ON tx.day <= snap.s GROUP BY 1, 2
