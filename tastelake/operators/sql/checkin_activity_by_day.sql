WITH p AS (SELECT business_id, trim(unnest(string_split(date, ','))) AS date FROM checkins),
e AS (SELECT business_id, CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_cast(date AS TIMESTAMP) END AS checkin_ts FROM p WHERE CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_cast(date AS TIMESTAMP) END IS NOT NULL)
SELECT business_id, CAST(checkin_ts AS DATE) AS checkin_date, count(*) AS n_checkins FROM e GROUP BY ALL
