SELECT business_id, date_trunc('hour', CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_cast(date AS TIMESTAMP) END) AS window_start, count(DISTINCT review_id) AS n_reviews
FROM reviews WHERE business_id IS NOT NULL AND CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_cast(date AS TIMESTAMP) END IS NOT NULL GROUP BY ALL HAVING count(DISTINCT review_id) >= 5
