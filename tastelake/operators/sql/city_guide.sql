WITH rest AS (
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
SELECT * FROM bl WHERE list_contains(list_transform(string_split(categories, ','), lambda x: trim(x)), 'Restaurants')
),
visits AS (SELECT business_id, sum(checkin_count) AS v FROM (
WITH d AS (
  SELECT business_id, date,
         CASE WHEN regexp_full_match(substr(date, 1, 10), '\d{4}-\d{2}-\d{2}') THEN try_cast(substr(date, 1, 10) AS DATE) END AS date_only
  FROM checkins)
SELECT business_id, date, date_only, CAST(isodow(date_only) AS VARCHAR) AS day_number,
       strftime(date_only, '%a') AS day,
       CAST(CASE WHEN date IS NOT NULL THEN len(string_split(date, ',')) END AS INTEGER) AS checkin_count
FROM d
) GROUP BY business_id),
mood AS (
WITH t AS (SELECT business_id, text, row_number() OVER () AS tid
           FROM (SELECT business_id, text FROM reviews UNION ALL SELECT business_id, text FROM tips)
           WHERE business_id IS NOT NULL),
w AS (SELECT tid, lower(unnest(regexp_extract_all(text, '\p{L}+'))) AS word FROM t WHERE text IS NOT NULL),
s AS (SELECT w.tid, avg(l.weight) AS score FROM w JOIN sentiment_words l ON w.word = lower(l.word) GROUP BY w.tid),
ts AS (SELECT t.business_id, CASE WHEN t.text IS NOT NULL THEN coalesce(s.score, 0.0) END AS score
       FROM t LEFT JOIN s ON t.tid = s.tid)
SELECT business_id, count(score) AS n_texts, avg(score) AS sentiment FROM ts GROUP BY business_id
),
late AS (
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
),
best AS (
  SELECT b_id, min(name) AS name, max(CASE WHEN isfinite(try_cast(star AS DOUBLE)) THEN try_cast(star AS DOUBLE) END) AS star,
         max(CASE WHEN regexp_full_match(review_count, '[+-]?\d+') THEN try_cast(review_count AS BIGINT) END) AS review_count
  FROM rest WHERE lower(trim(city)) = 'port averly' GROUP BY b_id)
SELECT row_number() OVER (ORDER BY star DESC, review_count DESC, b_id) AS rank, b_id, name, star, review_count,
       coalesce(v, 0) AS visits, sentiment, b_id IN (SELECT b_id FROM late) AS open_late
FROM best LEFT JOIN visits ON visits.business_id = b_id LEFT JOIN mood ON mood.business_id = b_id
WHERE star IS NOT NULL AND review_count IS NOT NULL
ORDER BY rank LIMIT 10
