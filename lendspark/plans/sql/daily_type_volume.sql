-- Daily count and amount per transaction type (others as 'autre').
WITH tx AS (
  SELECT DISTINCT ON (tx_id) *,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day
  FROM momo_tx
)
SELECT day, CASE WHEN type_tx IN ('retrait','dépôt','transfert_envoi','transfert_reçu','paiement_marchand','paiement_facture','épargne') THEN type_tx ELSE 'autre' END AS type, count(*) AS n_tx,
       coalesce(sum(montant_xof), 0.0) AS amount
FROM tx WHERE day IS NOT NULL GROUP BY 1, 2
