WITH counted AS (
  SELECT b.state, t.checkin_ts::DATE AS day, count(*) AS n
  FROM {{explode_checkins}} t JOIN {{clean_businesses}} b ON t.business_id = b.business_id GROUP BY ALL),
days AS (SELECT state, unnest(generate_series(min(day)::TIMESTAMP, max(day)::TIMESTAMP, INTERVAL 1 DAY))::DATE AS day FROM counted GROUP BY state),
series AS (SELECT d.state, d.day, coalesce(c.n, 0) AS n_checkins
           FROM days d LEFT JOIN counted c ON c.day = d.day AND c.state IS NOT DISTINCT FROM d.state),
a AS (SELECT *, avg(n_checkins) OVER (PARTITION BY state ORDER BY day RANGE BETWEEN INTERVAL 182 DAY PRECEDING AND INTERVAL 182 DAY FOLLOWING) AS trend FROM series),
b AS (SELECT *, avg(n_checkins - trend) OVER (PARTITION BY state, isodow(day)) AS weekday_part FROM a),
c AS (SELECT *, avg(n_checkins - trend - weekday_part) OVER (PARTITION BY state, month(day)) AS season_part FROM b),
d AS (SELECT *, n_checkins - trend - weekday_part - season_part AS rest FROM c),
e AS (SELECT *, sqrt(avg(rest * rest) OVER (PARTITION BY state ORDER BY day RANGE BETWEEN INTERVAL 182 DAY PRECEDING AND INTERVAL 182 DAY FOLLOWING)) AS s FROM d),
f AS (SELECT *, CASE WHEN s >= 0.000001 THEN rest / s END AS score FROM e)
SELECT state, day, n_checkins, trend, weekday_part, season_part, rest, score, coalesce(abs(score) > 5, false) AS unusual FROM f
