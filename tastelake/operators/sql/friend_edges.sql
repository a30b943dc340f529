SELECT DISTINCT user_id, f AS friend_id
FROM (SELECT user_id, trim(unnest(string_split(friends, ','))) AS f FROM reviewers)
WHERE f <> '' AND f <> 'None' AND f <> user_id
