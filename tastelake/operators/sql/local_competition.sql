WITH kinds AS (SELECT b_id, list(category) AS kinds FROM {{explode_categories}} GROUP BY b_id),
visits AS (SELECT business_id, sum(len(string_split(date, ','))) AS visits FROM checkins GROUP BY business_id),
p AS (SELECT b.business_id, b.latitude, b.longitude, b.stars, k.kinds, coalesce(v.visits, 0) AS visits
      FROM {{clean_businesses}} b LEFT JOIN kinds k ON k.b_id = b.business_id LEFT JOIN visits v ON v.business_id = b.business_id
      WHERE b.is_open AND b.latitude IS NOT NULL AND b.longitude IS NOT NULL),
rivals AS (
  SELECT a.business_id, b.stars > a.stars AS better, b.stars, b.visits
  FROM p a JOIN p b ON a.business_id <> b.business_id AND list_has_any(a.kinds, b.kinds)
  WHERE 2 * 6371008.8 * asin(sqrt(least(1.0, pow(sin((radians(b.latitude) - radians(a.latitude)) / 2), 2)
        + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin((radians(b.longitude) - radians(a.longitude)) / 2), 2)))) <= 1000),
r AS (SELECT business_id, count(*) AS n, avg(stars) AS mean, count(*) FILTER (better) AS better, sum(visits) AS visits FROM rivals GROUP BY business_id)
SELECT p.business_id, coalesce(r.n, 0) AS n_rivals, r.mean AS rival_mean_stars, coalesce(r.better, 0) AS n_better, p.visits::BIGINT AS visits,
       CASE WHEN p.visits + coalesce(r.visits, 0) > 0 THEN p.visits / (p.visits + coalesce(r.visits, 0)) END AS visit_share
FROM p LEFT JOIN r ON r.business_id = p.business_id
