WITH d AS (
  SELECT business_id, date,
         CASE WHEN regexp_full_match(substr(date, 1, 10), '\d{4}-\d{2}-\d{2}') THEN try_cast(substr(date, 1, 10) AS DATE) END AS date_only
  FROM checkins)
SELECT business_id, date, date_only, CAST(isodow(date_only) AS VARCHAR) AS day_number,
       strftime(date_only, '%a') AS day,
       CAST(CASE WHEN date IS NOT NULL THEN len(string_split(date, ',')) END AS INTEGER) AS checkin_count
FROM d
