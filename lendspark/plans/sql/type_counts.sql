-- Rows per client and known transaction type, zero-filled.
WITH tx AS (SELECT DISTINCT ON (tx_id) * FROM momo_tx)
SELECT client_id,
       count(*) FILTER (WHERE type_tx = 'retrait') AS nb_retrait,
       count(*) FILTER (WHERE type_tx = 'dépôt') AS nb_dépôt,
       count(*) FILTER (WHERE type_tx = 'transfert_envoi') AS nb_transfert_envoi,
       count(*) FILTER (WHERE type_tx = 'transfert_reçu') AS nb_transfert_reçu,
       count(*) FILTER (WHERE type_tx = 'paiement_marchand') AS nb_paiement_marchand,
       count(*) FILTER (WHERE type_tx = 'paiement_facture') AS nb_paiement_facture,
       count(*) FILTER (WHERE type_tx = 'épargne') AS nb_épargne
FROM tx GROUP BY client_id
