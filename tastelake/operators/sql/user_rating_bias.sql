WITH latest AS (
  SELECT review_id, user_id, business_id, stars, useful, funny, cool, text, date FROM (
    SELECT *, row_number() OVER (
      PARTITION BY review_id
      ORDER BY CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_cast(date AS TIMESTAMP) END DESC NULLS LAST, useful DESC NULLS LAST, text DESC NULLS LAST, user_id DESC NULLS LAST,
               business_id DESC NULLS LAST, stars DESC NULLS LAST, funny DESC NULLS LAST, cool DESC NULLS LAST,
               date DESC NULLS LAST) AS rn
    FROM reviews)
  WHERE rn = 1),
r AS (SELECT * FROM latest WHERE stars IS NOT NULL AND user_id IS NOT NULL AND business_id IS NOT NULL),
m AS (SELECT business_id, avg(stars) AS bm FROM r GROUP BY business_id)
SELECT r.user_id, count(*) AS n_reviews, avg(r.stars - m.bm) AS bias FROM r JOIN m ON r.business_id = m.business_id
GROUP BY r.user_id HAVING count(*) >= 5
