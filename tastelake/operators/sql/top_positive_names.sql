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
p AS (SELECT bl.name, count(*) AS n_reviews FROM reviews r JOIN bl ON r.business_id = bl.b_id
      WHERE r.stars > 3.0 GROUP BY bl.name)
SELECT CAST(row_number() OVER (ORDER BY n_reviews DESC, name ASC NULLS LAST) AS INTEGER) AS rank, name, n_reviews
FROM p ORDER BY n_reviews DESC, name ASC NULLS LAST LIMIT 10
