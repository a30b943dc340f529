WITH t AS (SELECT max(CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_cast(date AS TIMESTAMP) END) AS t FROM reviews),
l AS (SELECT business_id, max(CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_cast(date AS TIMESTAMP) END) AS last_review FROM reviews WHERE business_id IS NOT NULL AND CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_cast(date AS TIMESTAMP) END IS NOT NULL GROUP BY business_id),
o AS (SELECT DISTINCT business_id FROM businesses WHERE is_open = '1')
SELECT o.business_id, l.last_review FROM o LEFT JOIN l ON o.business_id = l.business_id, t
WHERE l.last_review IS NULL OR l.last_review < t.t - INTERVAL 365 DAYS
