WITH r AS (SELECT user_id, count(*) AS n, avg(stars) AS s, min(CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_cast(date AS TIMESTAMP) END) AS f, max(CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_cast(date AS TIMESTAMP) END) AS l FROM reviews WHERE user_id IS NOT NULL GROUP BY user_id),
t AS (SELECT user_id, count(*) AS n, min(CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_cast(date AS TIMESTAMP) END) AS f, max(CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_cast(date AS TIMESTAMP) END) AS l FROM tips WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT coalesce(r.user_id, t.user_id) AS user_id, coalesce(r.n, 0) AS n_reviews, coalesce(t.n, 0) AS n_tips, r.s AS mean_stars_given,
       CASE WHEN r.f IS NULL THEN t.f WHEN t.f IS NULL THEN r.f ELSE least(r.f, t.f) END AS first_active,
       CASE WHEN r.l IS NULL THEN t.l WHEN t.l IS NULL THEN r.l ELSE greatest(r.l, t.l) END AS last_active
FROM r FULL OUTER JOIN t ON r.user_id = t.user_id
