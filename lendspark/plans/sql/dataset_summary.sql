-- One-row overview: table sizes, mean amount, first and last valid day, matrix shape.
WITH tx AS (
  SELECT DISTINCT ON (tx_id) *,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day
  FROM momo_tx
)
SELECT (SELECT count(*) FROM borrowers) AS n_clients, count(*) AS n_tx, (SELECT count(DISTINCT client_id) FROM telco_usage) AS n_telco,
       avg(montant_xof) AS mean_amount, min(day) AS first_day, max(day) AS last_day,
       (SELECT count(*) FROM borrowers) AS matrix_rows, 39 AS matrix_cols
FROM tx
