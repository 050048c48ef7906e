-- Population stability index contributions per 50-point score bin, newest against previous version.
WITH s AS (SELECT DISTINCT ON (score_id) * FROM model_scores
           WHERE model_version IN ('gbt-2024.05', 'gbt-2024.06-cal') AND proba IS NOT NULL AND NOT isnan(proba)),
b AS (SELECT model_version,
             CAST(least(greatest(floor((floor(300.0 + 600.0 * proba) - 300) / 50) * 50 + 300, 300), 850) AS INTEGER) AS bin_lo FROM s),
t AS (SELECT count(*) FILTER (WHERE model_version = 'gbt-2024.05') AS te, count(*) FILTER (WHERE model_version = 'gbt-2024.06-cal') AS ta FROM s),
bins AS (SELECT CAST(generate_series AS INTEGER) AS bin_lo FROM generate_series(300, 850, 50)),
c AS (SELECT bins.bin_lo,
             coalesce(count(*) FILTER (WHERE b.model_version = 'gbt-2024.05') / nullif(any_value(te), 0), 0.0) AS e,
             coalesce(count(*) FILTER (WHERE b.model_version = 'gbt-2024.06-cal') / nullif(any_value(ta), 0), 0.0) AS a
      FROM bins CROSS JOIN t LEFT JOIN b ON b.bin_lo = bins.bin_lo GROUP BY 1),
sh AS (SELECT bin_lo, CASE WHEN e = 0 THEN 0.0001 ELSE e END AS e_share, CASE WHEN a = 0 THEN 0.0001 ELSE a END AS a_share FROM c)
SELECT bin_lo, e_share, a_share, (a_share - e_share) * ln(a_share / e_share) AS contribution FROM sh
