-- Explanation and recommendation of each reply, with the fallback texts.
WITH c AS (SELECT reply_id, reply, regexp_replace(reply, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS c FROM explanation_replies)
SELECT reply_id,
       CASE WHEN reply IS NULL THEN 'Erreur LLM'
            WHEN contains(c, 'EXPLICATION:') AND contains(c, 'RECOMMANDATION:')
            THEN regexp_replace(replace(string_split(c, 'RECOMMANDATION:')[1], 'EXPLICATION:', ''), '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')
            ELSE c END AS explanation,
       CASE WHEN reply IS NULL THEN 'Révision manuelle recommandée.'
            WHEN contains(c, 'EXPLICATION:') AND contains(c, 'RECOMMANDATION:')
            THEN regexp_replace(string_split(c, 'RECOMMANDATION:')[2], '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')
            ELSE 'Procéder selon les politiques internes.' END AS recommendation
FROM c
