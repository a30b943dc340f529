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
SELECT a.category AS category_a, b.category AS category_b, count(DISTINCT a.b_id) AS n_businesses
FROM cats a JOIN cats b ON a.b_id = b.b_id AND a.category < b.category GROUP BY ALL
