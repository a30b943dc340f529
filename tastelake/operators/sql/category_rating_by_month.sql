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
