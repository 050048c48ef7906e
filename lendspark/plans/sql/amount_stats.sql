-- Mean, exact median, sample std, max and min of non-null amounts per client.
WITH tx AS (
  SELECT DISTINCT ON (tx_id) *,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day
  FROM momo_tx
)
SELECT client_id,
       coalesce(avg(montant_xof), 0.0) AS montant_moyen_xof,
       coalesce(median(montant_xof), 0.0) AS montant_median_xof,
       coalesce(stddev_samp(montant_xof), 0.0) AS montant_std_xof,
       coalesce(max(montant_xof), 0.0) AS montant_max_xof,
       coalesce(min(montant_xof), 0.0) AS montant_min_xof
FROM tx GROUP BY client_id
