WITH f AS (
  SELECT r.*, (r.business_id IS NULL OR NOT EXISTS (SELECT 1 FROM businesses b WHERE b.business_id = r.business_id)) AS bad_b,
         (r.user_id IS NULL OR NOT EXISTS (SELECT 1 FROM reviewers u WHERE u.user_id = r.user_id)) AS bad_u
  FROM reviews r)
SELECT review_id, user_id, business_id, stars, useful, funny, cool, text, date,
       CASE WHEN bad_b AND bad_u THEN 'both' WHEN bad_b THEN 'business' ELSE 'user' END AS missing
FROM f WHERE bad_b OR bad_u
