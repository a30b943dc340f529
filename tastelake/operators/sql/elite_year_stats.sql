WITH p AS (
  SELECT user_id, average_stars, list_transform(string_split(elite, ','), lambda x: trim(x)) AS ps
  FROM reviewers WHERE elite IS NOT NULL),
y AS (
  SELECT user_id, average_stars, CAST(unnest(list_filter(ps, lambda x: regexp_full_match(x, '\d{4}'))) AS INTEGER) AS year FROM p
  UNION ALL
  SELECT user_id, average_stars, 2020 AS year FROM p
  WHERE list_contains(list_transform(range(1, len(ps)), lambda i: ps[i] = '20' AND ps[i + 1] = '20'), true)),
d AS (SELECT DISTINCT user_id, average_stars, year FROM y)
SELECT year, count(DISTINCT user_id) AS n_elite, avg(average_stars) AS mean_average_stars FROM d GROUP BY year
