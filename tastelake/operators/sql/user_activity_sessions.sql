WITH ev AS (
  SELECT user_id, business_id, CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_cast(date AS TIMESTAMP) END AS ts FROM reviews WHERE user_id IS NOT NULL AND CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_cast(date AS TIMESTAMP) END IS NOT NULL
  UNION ALL
  SELECT user_id, business_id, CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_cast(date AS TIMESTAMP) END AS ts FROM tips WHERE user_id IS NOT NULL AND CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_cast(date AS TIMESTAMP) END IS NOT NULL),
n AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, business_id) AS seq FROM ev),
g AS (SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY user_id ORDER BY seq) IS NULL
                       OR ts - lag(ts) OVER (PARTITION BY user_id ORDER BY seq) > INTERVAL 30 MINUTES THEN 1 ELSE 0 END AS brk
      FROM n),
s AS (SELECT *, sum(brk) OVER (PARTITION BY user_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n_events, count(DISTINCT business_id) AS n_businesses
FROM s GROUP BY user_id, sid
