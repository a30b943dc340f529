WITH t AS (SELECT business_id, count(*) AS n, avg(length(text)) AS m FROM tips WHERE business_id IS NOT NULL GROUP BY business_id),
r AS (SELECT business_id, count(*) AS n, avg(length(text)) AS m FROM reviews WHERE business_id IS NOT NULL GROUP BY business_id)
SELECT coalesce(t.business_id, r.business_id) AS business_id, coalesce(t.n, 0) AS n_tips, coalesce(r.n, 0) AS n_reviews,
       t.m AS mean_tip_chars, r.m AS mean_review_chars
FROM t FULL OUTER JOIN r ON t.business_id = r.business_id
