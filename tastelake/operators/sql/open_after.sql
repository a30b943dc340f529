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
j AS (SELECT b_id, replace(hours, '''', '"') AS h FROM bl WHERE hours IS NOT NULL AND json_valid(replace(hours, '''', '"'))),
e AS (SELECT b_id, day, json_extract_string(h, '$."' || day || '"') AS rng FROM (SELECT b_id, h, unnest(json_keys(h)) AS day FROM j)),
m AS (SELECT b_id, day,
        CAST(regexp_extract(rng, '^\s*(\d{1,2}):(\d{1,2})\s*-\s*(\d{1,2}):(\d{1,2})\s*$', 1) AS INTEGER) AS h1,
        CAST(regexp_extract(rng, '^\s*(\d{1,2}):(\d{1,2})\s*-\s*(\d{1,2}):(\d{1,2})\s*$', 2) AS INTEGER) AS m1,
        CAST(regexp_extract(rng, '^\s*(\d{1,2}):(\d{1,2})\s*-\s*(\d{1,2}):(\d{1,2})\s*$', 3) AS INTEGER) AS h2,
        CAST(regexp_extract(rng, '^\s*(\d{1,2}):(\d{1,2})\s*-\s*(\d{1,2}):(\d{1,2})\s*$', 4) AS INTEGER) AS m2
      FROM e WHERE regexp_full_match(rng, '\s*\d{1,2}:\d{1,2}\s*-\s*\d{1,2}:\d{1,2}\s*')),
h AS (SELECT DISTINCT b_id, day, CAST(h1 * 60 + m1 AS INTEGER) AS open_minute, CAST(h2 * 60 + m2 AS INTEGER) AS close_minute
FROM m WHERE h1 < 24 AND h2 < 24 AND m1 < 60 AND m2 < 60)
SELECT DISTINCT h.b_id, n.name, h.day FROM h JOIN (SELECT DISTINCT b_id, name FROM bl WHERE is_open = '1') n ON h.b_id = n.b_id
WHERE (close_minute > open_minute AND close_minute > 1320) OR close_minute <= open_minute
