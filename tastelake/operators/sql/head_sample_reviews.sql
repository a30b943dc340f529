SELECT * FROM reviews ORDER BY review_id ASC NULLS FIRST, date ASC NULLS FIRST LIMIT 999999
