WITH latest AS (
  SELECT review_id, user_id, business_id, stars, useful, funny, cool, text, date FROM (
    SELECT *, row_number() OVER (
      PARTITION BY review_id
      ORDER BY CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_cast(date AS TIMESTAMP) END DESC NULLS LAST, useful DESC NULLS LAST, text DESC NULLS LAST, user_id DESC NULLS LAST,
               business_id DESC NULLS LAST, stars DESC NULLS LAST, funny DESC NULLS LAST, cool DESC NULLS LAST,
               date DESC NULLS LAST) AS rn
    FROM reviews)
  WHERE rn = 1),
d AS (SELECT business_id, max(try_cast(stars AS DOUBLE)) AS declared FROM businesses GROUP BY business_id),
s AS (SELECT business_id, count(*) AS n_reviews, avg(stars) AS mean_stars FROM latest WHERE business_id IS NOT NULL GROUP BY business_id)
SELECT s.business_id, s.n_reviews, s.mean_stars, floor(s.mean_stars * 2 + 0.5) / 2 AS rounded, d.declared,
       (floor(s.mean_stars * 2 + 0.5) / 2) = d.declared AS matches
FROM s JOIN d ON s.business_id = d.business_id
