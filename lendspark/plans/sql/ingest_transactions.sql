-- Clean distinct transactions: ISO day, amount present and not negative, hour 0-23, known type.
WITH tx AS (
  SELECT DISTINCT ON (tx_id) *,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day
  FROM momo_tx
)
SELECT tx_id, client_id, day AS date, CAST(date_trunc('month', day) AS DATE) AS mois, heure, type_tx, montant_xof,
       operateur, region, recu_le
FROM tx
WHERE day IS NOT NULL AND montant_xof IS NOT NULL AND montant_xof >= 0 AND heure BETWEEN 0 AND 23
  AND type_tx IN ('retrait','dépôt','transfert_envoi','transfert_reçu','paiement_marchand','paiement_facture','épargne')
