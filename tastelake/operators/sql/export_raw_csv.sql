SELECT 'businesses' AS table_name, count(*) AS rows_in, count(*) AS rows_out, 0 AS rows_changed FROM businesses
UNION ALL SELECT 'tips', count(*), count(*), 0 FROM tips
UNION ALL SELECT 'checkins', count(*), count(*), 0 FROM checkins
