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
ids AS (SELECT DISTINCT b_id FROM bl WHERE list_contains(list_transform(string_split(categories, ','), lambda x: trim(x)), 'Restaurants'))
SELECT r.review_id, r.business_id, bl.name, r.stars, r.date
FROM reviews r JOIN bl ON r.business_id = bl.b_id WHERE r.business_id IN (SELECT b_id FROM ids)
