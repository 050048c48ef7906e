-- The twenty accounts with the largest total amount and their share of all amounts.
WITH tx AS (
  SELECT DISTINCT ON (tx_id) *,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day
  FROM momo_tx
),
p AS (SELECT client_id, coalesce(sum(montant_xof), 0.0) AS total, count(*) AS n_tx FROM tx GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY total DESC, client_id) AS INTEGER) AS rank, client_id, total, n_tx,
       total / (SELECT sum(montant_xof) FROM tx) AS share
FROM p ORDER BY total DESC, client_id LIMIT 20
