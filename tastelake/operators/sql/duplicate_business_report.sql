SELECT business_id, count(*) AS n_rows,
       count(DISTINCT (business_id, name, address, city, state, postal_code, latitude, longitude, stars,
                       review_count, is_open, attributes, categories, hours)) AS n_versions,
       min(try_cast(review_count AS BIGINT)) AS min_review_count,
       max(try_cast(review_count AS BIGINT)) AS max_review_count
FROM businesses GROUP BY business_id HAVING count(*) >= 2
