WITH r AS (SELECT business_id, stars, CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_cast(date AS TIMESTAMP) END AS ts FROM reviews),
pl AS (SELECT DISTINCT business_id, state, city FROM businesses)
SELECT pl.state, pl.city, CAST(year(r.ts) AS INTEGER) AS year, count(*) AS n_reviews, avg(r.stars) AS mean_stars
FROM r JOIN pl ON r.business_id = pl.business_id WHERE r.ts IS NOT NULL GROUP BY ALL
