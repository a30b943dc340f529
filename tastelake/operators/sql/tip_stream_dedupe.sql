SELECT DISTINCT business_id, user_id, text, date FROM tips
