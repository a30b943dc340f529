WITH latest AS (
  SELECT user_id, business_id, CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_cast(date AS TIMESTAMP) END AS at
  FROM {{review_upsert}}),
v AS (SELECT DISTINCT l.user_id, l.at, c.category FROM latest l JOIN {{explode_categories}} c ON c.b_id = l.business_id
      WHERE l.user_id IS NOT NULL AND l.at IS NOT NULL),
users AS (SELECT count(DISTINCT user_id) AS n FROM v),
common AS (SELECT category FROM v GROUP BY category HAVING count(DISTINCT user_id) * 20 >= (SELECT n FROM users)),
w AS (SELECT * FROM v WHERE category IN (SELECT category FROM common)),
pairs AS (SELECT DISTINCT a.user_id, a.category AS first_category, b.category AS second_category, NULL AS third_category
          FROM w a JOIN w b ON a.user_id = b.user_id AND a.at < b.at),
triples AS (SELECT DISTINCT a.user_id, a.category AS first_category, b.category AS second_category, c.category AS third_category
            FROM w a JOIN w b ON a.user_id = b.user_id AND a.at < b.at JOIN w c ON b.user_id = c.user_id AND b.at < c.at)
SELECT first_category, second_category, third_category, count(*) AS n_users, count(*) / (SELECT n FROM users) AS share
FROM (FROM pairs UNION ALL FROM triples) GROUP BY ALL HAVING count(*) * 20 >= (SELECT n FROM users)
