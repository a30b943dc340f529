WITH d AS (SELECT business_id, max(try_cast(review_count AS BIGINT)) AS declared FROM businesses GROUP BY business_id),
c AS (SELECT business_id, count(DISTINCT review_id) AS counted FROM reviews GROUP BY business_id)
SELECT d.business_id, d.declared, coalesce(c.counted, 0) AS counted, coalesce(c.counted, 0) - d.declared AS difference
FROM d LEFT JOIN c ON d.business_id = c.business_id
