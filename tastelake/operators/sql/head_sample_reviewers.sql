SELECT * FROM reviewers ORDER BY user_id ASC NULLS FIRST LIMIT 999999
