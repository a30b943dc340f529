SELECT business_id, count(DISTINCT review_id) AS n_reviews FROM reviews WHERE business_id IS NOT NULL GROUP BY business_id
