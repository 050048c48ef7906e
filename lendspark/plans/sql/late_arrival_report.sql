-- Arrivals, late arrivals (lag over one day), undated rows and largest lag per arrival day.
WITH tx AS (
  SELECT DISTINCT ON (tx_id) *,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day
  FROM momo_tx
),
a AS (SELECT CAST(timezone('UTC', recu_le) AS DATE) AS arrival_day, day FROM tx)
SELECT arrival_day, count(*) AS arrived, count(*) FILTER (WHERE arrival_day - day > 1) AS late,
       count(*) FILTER (WHERE day IS NULL) AS undated, CAST(max(arrival_day - day) AS INTEGER) AS max_lag_days
FROM a GROUP BY 1
