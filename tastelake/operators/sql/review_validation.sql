WITH r AS (
  SELECT *, CASE WHEN user_id IS NULL THEN 'null_user' WHEN business_id IS NULL THEN 'null_business'
                 WHEN stars IS NULL OR stars NOT IN (1.0, 2.0, 3.0, 4.0, 5.0) THEN 'bad_stars'
                 WHEN CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_cast(date AS TIMESTAMP) END IS NULL THEN 'bad_date' END AS pre
  FROM reviews),
d AS (SELECT *, row_number() OVER (PARTITION BY review_id, user_id, business_id, stars, useful, funny, cool, text, date) AS rn FROM r WHERE pre IS NULL)
SELECT review_id, user_id, business_id, stars, useful, funny, cool, text, date, pre AS reason FROM r WHERE pre IS NOT NULL
UNION ALL
SELECT review_id, user_id, business_id, stars, useful, funny, cool, text, date, 'duplicate' AS reason FROM d WHERE rn > 1
