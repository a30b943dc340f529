WITH RECURSIVE b AS (
  SELECT business_id AS id, name, latitude, longitude, floor(latitude * 2000 + 0.5) / 2000 AS la, floor(longitude * 2000 + 0.5) / 2000 AS lo
  FROM {{clean_businesses}} WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
near AS (
  SELECT * FROM (
    SELECT a.id AS u, b.id AS v,
           2 * 6371008.8 * asin(sqrt(least(1.0, pow(sin((radians(b.la) - radians(a.la)) / 2), 2)
           + cos(radians(a.la)) * cos(radians(b.la)) * pow(sin((radians(b.lo) - radians(a.lo)) / 2), 2)))) AS m
    FROM b a CROSS JOIN b) WHERE m <= 1500),
core AS (SELECT u AS id FROM near GROUP BY u HAVING count(*) >= 3),
link AS (SELECT u, v FROM near WHERE u IN (FROM core) AND v IN (FROM core)),
reached AS (SELECT id AS u, id AS v FROM core UNION SELECT r.u, l.v FROM reached r JOIN link l ON l.u = r.v),
area AS (SELECT u AS id, min(v) AS neighborhood FROM reached GROUP BY u),
member AS (
  SELECT * FROM area
  UNION ALL
  SELECT n.u, arg_min(a.neighborhood, (floor(n.m * 100), n.v)) FROM near n JOIN area a ON a.id = n.v
  WHERE n.u NOT IN (FROM core) GROUP BY n.u),
visits AS (SELECT business_id, sum(len(string_split(date, ','))) AS visits FROM checkins GROUP BY business_id),
m AS (SELECT neighborhood, b.*, coalesce(visits, 0) AS visits FROM member JOIN b USING (id) LEFT JOIN visits ON business_id = id)
SELECT neighborhood, count(*) AS n_businesses, min(latitude) AS south, max(latitude) AS north, min(longitude) AS west, max(longitude) AS east,
       arg_min(id, (-visits, id)) AS b_id, arg_min(struct_pack(name), (-visits, id)).name AS name, max(visits)::BIGINT AS visits
FROM m GROUP BY neighborhood
