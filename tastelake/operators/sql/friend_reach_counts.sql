WITH e AS (
  SELECT DISTINCT user_id, f AS friend_id
  FROM (SELECT user_id, trim(unnest(string_split(friends, ','))) AS f FROM reviewers)
  WHERE f <> '' AND f <> 'None' AND f <> user_id),
c AS (
  SELECT e.user_id, count(*) AS n_listed,
         count(*) FILTER (WHERE EXISTS (SELECT 1 FROM reviewers u WHERE u.user_id = e.friend_id)) AS n_known,
         count(*) FILTER (WHERE EXISTS (SELECT 1 FROM e e2 WHERE e2.user_id = e.friend_id AND e2.friend_id = e.user_id)) AS n_mutual
  FROM e GROUP BY e.user_id)
SELECT u.user_id, coalesce(c.n_listed, 0) AS n_listed, coalesce(c.n_known, 0) AS n_known, coalesce(c.n_mutual, 0) AS n_mutual
FROM reviewers u LEFT JOIN c ON u.user_id = c.user_id
