-- One row per request item of the raw bodies (redeliveries once).
WITH r AS (SELECT DISTINCT ON (req_seq) req_seq, channel, batch_id, body FROM scoring_requests),
d AS (SELECT *, CASE WHEN coalesce(json_valid(body), false) THEN json_type(body) = 'OBJECT' ELSE false END AS decoded FROM r),
b AS (SELECT *, CASE WHEN decoded THEN coalesce(json_type(body, '$.requests') = 'ARRAY', false) ELSE false END AS is_batch FROM d),
it AS (
  SELECT req_seq, channel, batch_id, CAST(pos AS INTEGER) AS pos, decoded,
         CAST(json_extract(body, '$.requests[' || pos || ']') AS JSON) AS item
  FROM (SELECT *, unnest(range(CAST(json_array_length(body, '$.requests') AS BIGINT))) AS pos FROM b WHERE is_batch)
  UNION ALL SELECT req_seq, channel, batch_id, 0, decoded, CAST(body AS JSON) FROM b WHERE decoded AND NOT is_batch
  UNION ALL SELECT req_seq, channel, batch_id, NULL, decoded, NULL FROM b WHERE NOT decoded
)
SELECT req_seq, channel, batch_id, pos, decoded,
       CASE WHEN json_type(item, '$.client_id') = 'VARCHAR' THEN json_extract_string(item, '$.client_id') END AS client_id,
       coalesce(json_type(item, '$.mobile_money') = 'OBJECT', false) AS has_mobile_money,
       coalesce(json_type(item, '$.telco') = 'OBJECT', false) AS has_telco,
       coalesce(json_type(item, '$.profil') = 'OBJECT', false) AS has_profil,
       CASE WHEN json_type(item, '$.with_explanation') = 'BOOLEAN' THEN CAST(json_extract(item, '$.with_explanation') AS BOOLEAN) END AS with_explanation
FROM it
