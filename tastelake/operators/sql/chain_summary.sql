SELECT name, count(DISTINCT business_id) AS n_businesses,
       count(DISTINCT CASE WHEN city IS NOT NULL THEN coalesce(state, '<null>') || chr(1) || city END) AS n_cities,
       count(DISTINCT CASE WHEN is_open = '1' THEN business_id END) AS n_open
FROM businesses WHERE name IS NOT NULL GROUP BY name HAVING count(DISTINCT business_id) >= 2
