-- Active months, mean and sample std of monthly counts, and regularity in [0, 1].
WITH tx AS (
  SELECT DISTINCT ON (tx_id) *,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day
  FROM momo_tx
),
m AS (SELECT client_id, date_trunc('month', day) AS mois, count(*) AS n FROM tx WHERE day IS NOT NULL GROUP BY 1, 2),
a AS (SELECT client_id, count(*) AS mois_actifs, avg(n) AS tx_mois_moyen, stddev_samp(n) AS tx_mois_std FROM m GROUP BY 1)
SELECT client_id, mois_actifs, tx_mois_moyen, tx_mois_std,
       round_even(least(greatest(1.0 - coalesce(tx_mois_std, 0.0) / tx_mois_moyen, 0.0), 1.0) * 10000.0, 0) / 10000.0 + 0.0
         AS regularite_mensuelle
FROM a
