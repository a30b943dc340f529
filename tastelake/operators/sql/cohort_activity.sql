WITH c AS (SELECT user_id, year(CASE WHEN regexp_full_match(member_since, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_cast(member_since AS TIMESTAMP) END) AS cohort FROM reviewers),
c2 AS (SELECT * FROM c WHERE cohort IS NOT NULL),
s AS (SELECT cohort, count(*) AS n_cohort FROM c2 GROUP BY cohort),
y AS (SELECT DISTINCT user_id, year(CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_cast(date AS TIMESTAMP) END) AS year FROM reviews WHERE user_id IS NOT NULL AND CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_cast(date AS TIMESTAMP) END IS NOT NULL),
a AS (SELECT c2.cohort, y.year, count(*) AS n_active FROM c2 JOIN y ON c2.user_id = y.user_id GROUP BY ALL)
SELECT CAST(a.cohort AS INTEGER) AS cohort, CAST(a.year AS INTEGER) AS year, s.n_cohort, a.n_active, a.n_active / s.n_cohort AS share
FROM a JOIN s ON a.cohort = s.cohort
