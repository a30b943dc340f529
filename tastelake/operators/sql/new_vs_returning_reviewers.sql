WITH v AS (SELECT user_id, substr(date, 1, 7) AS month FROM reviews WHERE user_id IS NOT NULL AND CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_cast(date AS TIMESTAMP) END IS NOT NULL),
f AS (SELECT user_id, min(month) AS fm FROM v GROUP BY user_id),
a AS (SELECT DISTINCT user_id, month FROM v)
SELECT a.month, count(*) AS n_active, count(*) FILTER (WHERE a.month = f.fm) AS n_new,
       count(*) - count(*) FILTER (WHERE a.month = f.fm) AS n_returning
FROM a JOIN f ON a.user_id = f.user_id GROUP BY a.month
