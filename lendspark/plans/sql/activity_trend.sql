-- 2*n90/n180 - 1 clamped to [-1, 2], 0 without a dated row in 180 days.
WITH tx AS (
  SELECT DISTINCT ON (tx_id) *,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day
  FROM momo_tx
),
w AS (SELECT client_id,
             CAST(count(*) FILTER (WHERE day >= DATE '2024-07-01' - INTERVAL 90 DAY AND montant_xof IS NOT NULL) AS DOUBLE) AS n90,
             CAST(count(*) FILTER (WHERE day >= DATE '2024-07-01' - INTERVAL 180 DAY AND montant_xof IS NOT NULL) AS DOUBLE) AS n180,
             count(*) FILTER (WHERE day >= DATE '2024-07-01' - INTERVAL 180 DAY) AS any180
      FROM tx GROUP BY client_id)
SELECT client_id,
       CASE WHEN any180 > 0
            THEN round_even(least(greatest(2.0 * n90 / (n180 + 1e-9) - 1.0, -1.0), 2.0) * 10000.0, 0) / 10000.0 + 0.0
            ELSE 0.0 END AS tendance_activite
FROM w
