-- The label table as written and read back: one row per client.
SELECT client_id, bon_payeur FROM borrowers
