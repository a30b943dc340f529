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
y AS (SELECT r.*, bl.name, CAST(year(CASE WHEN regexp_full_match(r.date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_cast(r.date AS TIMESTAMP) END) AS INTEGER) AS review_year
      FROM reviews r JOIN bl ON r.business_id = bl.b_id)
SELECT * FROM y WHERE review_year < 2020 OR review_year IN (2020, 2021)
