WITH fact AS (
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
SELECT r.review_id, r.user_id, r.business_id, r.stars, r.useful, r.funny, r.cool, r.text, r.date, bl.name
FROM reviews r JOIN bl ON r.business_id = bl.b_id
),
y AS (
  SELECT user_id, list_transform(string_split(elite, ','), lambda x: trim(x)) AS ps FROM reviewers),
r AS (SELECT user_id, stars, year(CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_cast(date AS TIMESTAMP) END) AS year FROM fact WHERE CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_cast(date AS TIMESTAMP) END IS NOT NULL),
f AS (
  SELECT r.*, coalesce(list_contains(ps, CAST(year AS VARCHAR))
                       OR (year = 2020 AND list_contains(list_transform(range(1, len(ps)), lambda i: ps[i] = '20' AND ps[i + 1] = '20'), true)),
                       false) AS is_elite
  FROM r JOIN y ON r.user_id = y.user_id)
SELECT year, is_elite, count(*) AS n_reviews, count(DISTINCT user_id) AS n_users, avg(stars) AS mean_stars FROM f GROUP BY ALL
