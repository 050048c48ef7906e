-- Five folds per class by a seeded md5 order.
SELECT client_id, bon_payeur,
       CAST((row_number() OVER (PARTITION BY bon_payeur ORDER BY md5(concat('42:', client_id)), client_id) - 1) % 5 AS INTEGER) AS fold
FROM borrowers
