WITH counted AS (
  SELECT c.category, date_trunc('month', t.checkin_ts)::DATE AS month
  FROM {{explode_checkins}} t JOIN {{explode_categories}} c ON t.business_id = c.b_id),
span AS (SELECT month(m) AS month, count(*) AS times
         FROM (SELECT unnest(generate_series(min(month)::TIMESTAMP, max(month)::TIMESTAMP, INTERVAL 1 MONTH)) AS m FROM counted) GROUP BY 1),
totals AS (SELECT category, month(month) AS month, count(*) AS n FROM counted GROUP BY ALL),
means AS (SELECT k.category, s.month, coalesce(t.n, 0) AS n_checkins, coalesce(t.n, 0) / s.times AS monthly_mean
          FROM (SELECT DISTINCT category FROM counted) k CROSS JOIN span s LEFT JOIN totals t ON t.category = k.category AND t.month = s.month)
SELECT category, month::INT AS month, n_checkins, monthly_mean, monthly_mean / avg(monthly_mean) OVER (PARTITION BY category) - 1 AS departure
FROM means
