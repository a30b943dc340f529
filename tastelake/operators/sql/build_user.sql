SELECT user_id, name, review_count, member_since, friends, useful, funny, cool, elite, fans, average_stars,
       compliment_cool, compliment_cute, compliment_funny, compliment_hot
FROM reviewers
