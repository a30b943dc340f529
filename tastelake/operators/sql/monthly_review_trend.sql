SELECT business_id, substr(date, 1, 7) AS month, count(*) AS n_reviews, avg(stars) AS mean_stars
FROM reviews WHERE business_id IS NOT NULL AND CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_cast(date AS TIMESTAMP) END IS NOT NULL GROUP BY ALL
