WITH v AS (
  SELECT DISTINCT review_id, business_id, stars,
         CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_cast(date AS TIMESTAMP) END AS ts
  FROM reviews),
standing AS (SELECT *, lead(ts) OVER (PARTITION BY review_id ORDER BY ts) AS until FROM v WHERE ts IS NOT NULL),
t AS (SELECT *, row_number() OVER () AS i,
             CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_cast(date AS TIMESTAMP) END AS moment
      FROM tips)
SELECT any_value(t.business_id) AS business_id, any_value(t.user_id) AS user_id, any_value(t.text) AS text, any_value(t.date) AS date,
       CASE WHEN any_value(t.business_id) IS NOT NULL AND any_value(moment) IS NOT NULL THEN count(s.review_id) END AS n_reviews,
       avg(s.stars) AS mean_stars
FROM t LEFT JOIN standing s ON s.business_id = t.business_id AND s.ts <= t.moment AND (s.until IS NULL OR s.until > t.moment)
GROUP BY i
