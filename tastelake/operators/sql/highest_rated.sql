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
p AS (SELECT b_id, name, city, try_cast(star AS DOUBLE) AS star, try_cast(review_count AS BIGINT) AS review_count FROM bl)
SELECT CAST(row_number() OVER (ORDER BY star DESC, review_count DESC, b_id, name NULLS LAST) AS INTEGER) AS rank,
       b_id, name, city, star, review_count
FROM p WHERE star IS NOT NULL AND review_count IS NOT NULL AND review_count >= 0
ORDER BY star DESC, review_count DESC, b_id, name NULLS LAST LIMIT 10
