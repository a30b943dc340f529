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
rv AS (SELECT r.user_id FROM reviews r JOIN bl ON r.business_id = bl.b_id),
nr AS (SELECT user_id, count(*) AS n FROM rv GROUP BY user_id),
nt AS (SELECT user_id, count(*) AS n FROM tips GROUP BY user_id),
a AS (SELECT u.user_id, u.name, coalesce(nr.n, 0) AS n_reviews, coalesce(nt.n, 0) AS n_tips,
             coalesce(nr.n, 0) + coalesce(nt.n, 0) AS activity
      FROM reviewers u LEFT JOIN nr ON u.user_id = nr.user_id LEFT JOIN nt ON u.user_id = nt.user_id)
SELECT CAST(row_number() OVER (ORDER BY activity DESC, user_id) AS INTEGER) AS rank, user_id, name, n_reviews, n_tips, activity
FROM a ORDER BY activity DESC, user_id LIMIT 10
