WITH m AS (
WITH b AS (
  SELECT business_id AS b_id, name, address, city, state, postal_code, latitude, longitude,
         stars AS star, review_count, is_open,
         CASE WHEN starts_with(categories, '[') AND json_valid(categories)
              THEN array_to_string(from_json(categories, '["VARCHAR"]'), ', ') ELSE categories END AS categories,
         hours
  FROM businesses),
bl AS (
  SELECT *, string_split(categories, ',')[1] AS category_1, string_split(categories, ',')[2] AS category_2,
         string_split(categories, ',')[3] AS category_3
  FROM b),
cats AS (
  SELECT DISTINCT b_id, trim(c) AS category
  FROM (SELECT b_id, unnest(string_split(categories, ',')) AS c FROM bl)
  WHERE trim(c) <> '')
SELECT cats.category, substr(r.date, 1, 7) AS month, count(*) AS n_reviews, avg(r.stars) AS mean_stars
FROM reviews r JOIN cats ON r.business_id = cats.b_id WHERE CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_cast(date AS TIMESTAMP) END IS NOT NULL GROUP BY ALL
),
n AS (SELECT category, CAST(month || '-01' AS DATE) AS d, n_reviews, mean_stars FROM m),
k AS (SELECT category, d FROM n UNION SELECT category, CAST(d + INTERVAL 1 MONTH AS DATE) FROM n)
SELECT k.category, strftime(k.d, '%Y-%m') AS month, coalesce(a.n_reviews, 0) AS n_reviews, a.mean_stars,
       coalesce(a.n_reviews, 0) - coalesce(b.n_reviews, 0) AS volume_change, a.mean_stars - b.mean_stars AS rating_change,
       CASE sign(coalesce(a.n_reviews, 0) - coalesce(b.n_reviews, 0)) WHEN 1 THEN 'rising' WHEN -1 THEN 'falling' ELSE 'steady' END AS trend
FROM k LEFT JOIN n a ON a.category = k.category AND a.d = k.d
       LEFT JOIN n b ON b.category = k.category AND b.d + INTERVAL 1 MONTH = k.d
WHERE k.d <= (SELECT max(d) FROM n)
