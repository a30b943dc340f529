WITH p AS (SELECT business_id, trim(unnest(string_split(date, ','))) AS date FROM checkins),
e AS (SELECT business_id, CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_cast(date AS TIMESTAMP) END AS ts FROM p),
h AS (SELECT business_id, hour(ts) AS hour, count(*) AS n FROM e WHERE ts IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY n DESC, hour) AS rk,
             sum(n) OVER (PARTITION BY business_id) AS total FROM h)
SELECT business_id, CAST(hour AS INTEGER) AS peak_hour, n AS peak_checkins, CAST(total AS BIGINT) AS n_checkins FROM r WHERE rk = 1
