WITH latest AS (
  SELECT review_id, user_id, business_id, stars, useful, funny, cool, text, date FROM (
    SELECT *, row_number() OVER (
      PARTITION BY review_id
      ORDER BY CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_cast(date AS TIMESTAMP) END DESC NULLS LAST, useful DESC NULLS LAST, text DESC NULLS LAST, user_id DESC NULLS LAST,
               business_id DESC NULLS LAST, stars DESC NULLS LAST, funny DESC NULLS LAST, cool DESC NULLS LAST,
               date DESC NULLS LAST) AS rn
    FROM reviews)
  WHERE rn = 1),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY business_id ORDER BY useful DESC NULLS LAST, review_id) AS INTEGER) AS rank
      FROM latest WHERE business_id IS NOT NULL)
SELECT business_id, rank, review_id, useful, stars FROM k WHERE rank <= 3
