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
  FROM b)
SELECT 'business' AS table_name, 16 AS n_columns, (SELECT count(*) FROM bl) AS n_rows, 'SUCCESS' AS status
UNION ALL SELECT 'business_rest', 16, (SELECT count(*) FROM bl WHERE 'Restaurants' IN (category_1, category_2, category_3)), 'SUCCESS'
UNION ALL SELECT 'review', 10, (SELECT count(*) FROM reviews r JOIN bl ON r.business_id = bl.b_id), 'SUCCESS'
UNION ALL SELECT 'user', 15, (SELECT count(*) FROM reviewers), 'SUCCESS'
UNION ALL SELECT 'tip', 5, (SELECT count(*) FROM tips), 'SUCCESS'
UNION ALL SELECT 'checkin', 6, (SELECT count(*) FROM checkins), 'SUCCESS'
