WITH u AS (
WITH latest AS (
  SELECT review_id, user_id, business_id, stars, useful, funny, cool, text, date FROM (
    SELECT *, row_number() OVER (
      PARTITION BY review_id
      ORDER BY CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_cast(date AS TIMESTAMP) END DESC NULLS LAST, useful DESC NULLS LAST, text DESC NULLS LAST, user_id DESC NULLS LAST,
               business_id DESC NULLS LAST, stars DESC NULLS LAST, funny DESC NULLS LAST, cool DESC NULLS LAST,
               date DESC NULLS LAST) AS rn
    FROM reviews)
  WHERE rn = 1)
SELECT * FROM latest
),
e AS (
SELECT DISTINCT user_id, f AS friend_id
FROM (SELECT user_id, trim(unnest(string_split(friends, ','))) AS f FROM reviewers)
WHERE f <> '' AND f <> 'None' AND f <> user_id
),
r AS (SELECT *, CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_cast(date AS TIMESTAMP) END AS ts FROM u WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_cast(date AS TIMESTAMP) END IS NOT NULL)
SELECT r.review_id, any_value(r.user_id) AS user_id, any_value(r.business_id) AS business_id, any_value(r.stars) AS stars,
       count(DISTINCT l.user_id) AS n_friends, arg_min(l.user_id, (l.ts, l.user_id)) AS first_friend, avg(l.stars) AS friend_mean_stars
FROM r JOIN e ON e.user_id = r.user_id JOIN r l ON l.user_id = e.friend_id AND l.business_id = r.business_id AND l.ts < r.ts
GROUP BY r.review_id
