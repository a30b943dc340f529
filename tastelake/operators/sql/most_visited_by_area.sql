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
v AS (SELECT business_id, CAST(sum(CASE WHEN date IS NOT NULL THEN len(string_split(date, ',')) END) AS BIGINT) AS visits
      FROM checkins GROUP BY business_id),
c AS (SELECT DISTINCT postal_code, b_id, name FROM bl WHERE postal_code IS NOT NULL),
r AS (SELECT c.postal_code, c.b_id, c.name, CAST(coalesce(v.visits, 0) AS BIGINT) AS visits FROM c LEFT JOIN v ON c.b_id = v.business_id),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY postal_code ORDER BY visits DESC, b_id, name NULLS LAST) AS INTEGER) AS rank FROM r)
SELECT postal_code, rank, b_id, name, visits FROM k WHERE rank <= 1
