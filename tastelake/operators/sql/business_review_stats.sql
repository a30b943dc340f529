SELECT business_id, count(*) AS n_rows, count(DISTINCT review_id) AS n_review_ids, count(DISTINCT user_id) AS n_reviewers,
       avg(stars) AS mean_stars, coalesce(sum(useful), 0) AS useful, coalesce(sum(funny), 0) AS funny,
       coalesce(sum(cool), 0) AS cool, min(CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_cast(date AS TIMESTAMP) END) AS first_review, max(CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_cast(date AS TIMESTAMP) END) AS last_review
FROM reviews WHERE business_id IS NOT NULL GROUP BY business_id
