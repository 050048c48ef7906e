-- Per channel: requests, replied, cleanly split, and all calls failed.
WITH r AS (SELECT DISTINCT ON (req_seq) req_seq, channel FROM scoring_requests),
p AS (SELECT req_seq, count(*) AS n,
             bool_or(reply IS NOT NULL AND contains(reply, 'EXPLICATION:') AND contains(reply, 'RECOMMANDATION:')) AS clean,
             bool_and(reply IS NULL) AS all_null FROM explanation_replies GROUP BY 1)
SELECT channel, count(*) AS requests, count(p.n) AS replied, count(*) FILTER (WHERE p.clean) AS clean,
       count(*) FILTER (WHERE p.all_null) AS failed
FROM r LEFT JOIN p USING (req_seq) GROUP BY 1
