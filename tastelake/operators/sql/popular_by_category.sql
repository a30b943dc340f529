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
  WHERE trim(c) <> ''),
n AS (SELECT business_id, count(DISTINCT review_id) AS n_reviews FROM reviews GROUP BY business_id),
r AS (SELECT cats.category, cats.b_id, coalesce(n.n_reviews, 0) AS n_reviews FROM cats LEFT JOIN n ON cats.b_id = n.business_id),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY n_reviews DESC, b_id) AS INTEGER) AS rank FROM r)
SELECT category, rank, b_id, n_reviews FROM k WHERE rank <= 10
