WITH c AS (
  SELECT business_id, nullif(nullif(regexp_replace(COLUMNS(* EXCLUDE (business_id)), '^\s+|\s+$', '', 'g'), ''), 'NaN') FROM businesses),
v AS (SELECT *, CASE WHEN regexp_full_match(review_count, '[+-]?\d+') THEN try_cast(review_count AS BIGINT) END AS n FROM c),
best AS (
  SELECT * FROM v QUALIFY row_number() OVER (
    PARTITION BY business_id
    ORDER BY n DESC NULLS LAST, name DESC NULLS LAST, address DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST,
             postal_code DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST, stars DESC NULLS LAST,
             review_count DESC NULLS LAST, is_open DESC NULLS LAST, attributes DESC NULLS LAST, categories DESC NULLS LAST,
             hours DESC NULLS LAST) = 1),
spelled AS (
  SELECT state, lower(city) AS lc, city FROM v WHERE city IS NOT NULL GROUP BY state, city
  QUALIFY row_number() OVER (PARTITION BY state, lower(city) ORDER BY count(*) DESC, city) = 1)
SELECT b.business_id, b.name, b.address, s.city, b.state, b.postal_code, try_cast(b.latitude AS DOUBLE) AS latitude,
       try_cast(b.longitude AS DOUBLE) AS longitude, try_cast(b.stars AS DOUBLE) AS stars, b.n AS review_count,
       CASE b.is_open WHEN '1' THEN true WHEN '0' THEN false END AS is_open
FROM best b LEFT JOIN spelled s ON b.state IS NOT DISTINCT FROM s.state AND lower(b.city) = s.lc
