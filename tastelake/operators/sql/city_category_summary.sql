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
cats AS (
  SELECT DISTINCT b_id, trim(c) AS category
  FROM (SELECT b_id, unnest(string_split(categories, ',')) AS c FROM bl)
  WHERE trim(c) <> ''),
pb AS (SELECT business_id, max(try_cast(stars AS DOUBLE)) AS star,
              max(CASE WHEN regexp_full_match(trim(review_count), '[+-]?\d+') THEN try_cast(trim(review_count) AS BIGINT) END) AS rc
       FROM businesses GROUP BY business_id),
pl AS (SELECT DISTINCT business_id, state, city FROM businesses)
SELECT pl.state, pl.city, cats.category, count(*) AS n_businesses, avg(pb.star) AS mean_star,
       CAST(coalesce(sum(pb.rc), 0) AS BIGINT) AS declared_reviews
FROM pl JOIN pb ON pl.business_id = pb.business_id JOIN cats ON cats.b_id = pl.business_id GROUP BY ALL
