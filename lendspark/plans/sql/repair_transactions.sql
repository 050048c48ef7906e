WITH tx AS (SELECT DISTINCT tx_id, client_id, date, type_tx, montant_xof FROM momo_tx),
known AS (
    SELECT type_tx AS name, regexp_replace(strip_accents(lower(type_tx)), '[^\p{L}\p{N}]', '', 'g') AS plain
    FROM (VALUES ('retrait'), ('dépôt'), ('transfert_envoi'), ('transfert_reçu'), ('paiement_marchand'),
                 ('paiement_facture'), ('épargne')) v(type_tx)
),
near AS (
    SELECT lower(trim(client_id)) AS folded, min(client_id) AS known_id
    FROM borrowers GROUP BY 1 HAVING count(*) = 1
),
fixed AS (
    SELECT tx.*,
        CASE WHEN tx.client_id IN (SELECT client_id FROM borrowers) THEN tx.client_id
             ELSE coalesce(near.known_id, tx.client_id) END AS new_client,
        CASE WHEN tx.type_tx IN (SELECT name FROM known) THEN tx.type_tx ELSE coalesce(known.name, tx.type_tx) END AS new_type,
        CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d')::DATE END AS iso,
        CASE WHEN regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(date, '%d/%m/%Y')::DATE END AS day_first
    FROM tx
    LEFT JOIN near ON near.folded = lower(trim(tx.client_id))
    LEFT JOIN known ON known.plain = regexp_replace(strip_accents(lower(tx.type_tx)), '[^\p{L}\p{N}]', '', 'g')
)
SELECT tx_id, new_client AS client_id, coalesce(iso, day_first) AS date, new_type AS type_tx, montant_xof,
    list_filter([CASE WHEN new_client <> client_id THEN 'client' END, CASE WHEN day_first IS NOT NULL THEN 'date' END,
                 CASE WHEN new_type <> type_tx THEN 'type' END], lambda x: x IS NOT NULL) AS repairs
FROM fixed
