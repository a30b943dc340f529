WITH p AS (SELECT business_id, trim(unnest(string_split(date, ','))) AS date FROM checkins)
SELECT business_id, CAST(CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_cast(date AS TIMESTAMP) END AS TIMESTAMP) AS checkin_ts FROM p WHERE CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_cast(date AS TIMESTAMP) END IS NOT NULL
