WITH d AS (
  SELECT *, strftime(delivered_at, '%Y-%m') AS batch,
         CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_cast(date AS TIMESTAMP) END AS ts
  FROM review_deliveries),
b AS (SELECT DISTINCT review_id, batch FROM d),
cur AS (
  SELECT b.review_id, b.batch, d.business_id, d.stars FROM b JOIN d ON d.review_id = b.review_id AND d.batch <= b.batch
  QUALIFY row_number() OVER (PARTITION BY b.review_id, b.batch
                             ORDER BY d.ts DESC NULLS LAST, d.stars DESC NULLS LAST, d.business_id DESC NULLS LAST) = 1),
p AS (
  SELECT *, row_number() OVER w AS i, lag(business_id) OVER w AS old_business, lag(stars) OVER w AS old_stars
  FROM cur WINDOW w AS (PARTITION BY review_id ORDER BY batch)),
c AS (SELECT * FROM p WHERE i = 1 OR business_id IS DISTINCT FROM old_business OR stars IS DISTINCT FROM old_stars)
SELECT batch, review_id, 1 AS change, business_id, stars FROM c WHERE business_id IS NOT NULL
UNION ALL SELECT batch, review_id, -1, old_business, old_stars FROM c WHERE i > 1 AND old_business IS NOT NULL
