-- 80/20 hold-out per class by a seeded md5 order; extra rows to the largest fractional parts.
WITH r AS (SELECT client_id, bon_payeur,
                  row_number() OVER (PARTITION BY bon_payeur ORDER BY md5(concat('42:', client_id)), client_id) AS rk
           FROM borrowers),
c AS (SELECT bon_payeur, count(*) * 0.2 AS ex, floor(count(*) * 0.2) AS base FROM borrowers GROUP BY 1),
t AS (SELECT ceil((SELECT count(*) FROM borrowers) * 0.2) - (SELECT sum(base) FROM c) AS extra),
a AS (SELECT bon_payeur, base + CASE WHEN row_number() OVER (ORDER BY ex - base DESC, bon_payeur) <= (SELECT extra FROM t)
                                     THEN 1 ELSE 0 END AS take FROM c)
SELECT client_id, r.bon_payeur, rk <= take AS is_test FROM r JOIN a USING (bon_payeur)
