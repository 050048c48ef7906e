-- Every stored transaction row with its declared columns.
SELECT tx_id, client_id, date, heure, type_tx, montant_xof, operateur, region, recu_le FROM momo_tx
