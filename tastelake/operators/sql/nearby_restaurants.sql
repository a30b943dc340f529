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
r AS (SELECT DISTINCT b_id, try_cast(latitude AS DOUBLE) AS lat, try_cast(longitude AS DOUBLE) AS lon FROM bl
      WHERE list_contains(list_transform(string_split(categories, ','), lambda x: trim(x)), 'Restaurants')),
p AS (SELECT * FROM r WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)),
d AS (SELECT a.b_id AS b_id_a, b.b_id AS b_id_b,
             2 * 6371008.8 * asin(sqrt(least(1.0, pow(sin((radians(b.lat) - radians(a.lat)) / 2), 2)
               + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin((radians(b.lon) - radians(a.lon)) / 2), 2)))) AS distance_m
      FROM p a JOIN p b ON a.b_id < b.b_id)
SELECT b_id_a, b_id_b, min(distance_m) AS distance_m FROM d WHERE distance_m <= 100 GROUP BY ALL
