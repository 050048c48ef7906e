-- Frequency of each value of the label, profile, region and operator, ranked.
WITH c AS (SELECT 'bon_payeur' AS column_name, CAST(bon_payeur AS VARCHAR) AS value, count(*) AS n FROM borrowers GROUP BY 2
UNION ALL SELECT 'profil' AS column_name, CAST(profil AS VARCHAR) AS value, count(*) AS n FROM borrowers GROUP BY 2
UNION ALL SELECT 'region' AS column_name, CAST(region AS VARCHAR) AS value, count(*) AS n FROM borrowers GROUP BY 2
UNION ALL SELECT 'operateur' AS column_name, CAST(operateur AS VARCHAR) AS value, count(*) AS n FROM borrowers GROUP BY 2)
SELECT column_name, value, n, CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, (value COLLATE "binary") ASC NULLS LAST) AS INTEGER) AS rank FROM c
