WITH b AS (SELECT DISTINCT regexp_extract(object_key, '^raw/([^/]+)/', 1) AS batch FROM landed_files
           WHERE regexp_extract(object_key, '^raw/([^/]+)/', 1) <> ''),
i AS (SELECT * FROM (VALUES ('business', 'csv'), ('checkin', 'csv'), ('tip', 'csv'), ('review', 'json'), ('user', 'json')) t(input, ext)),
o AS (SELECT object_key, line_count, regexp_extract(object_key, '^raw/([^/]+)/([^/]+)/([^/]+)\.([^/.]+)$', 1) AS batch,
             regexp_extract(object_key, '^raw/([^/]+)/([^/]+)/([^/]+)\.([^/.]+)$', 2) AS input, regexp_extract(object_key, '^raw/([^/]+)/([^/]+)/([^/]+)\.([^/.]+)$', 4) AS ext
      FROM landed_files WHERE size_bytes > 0 AND coalesce(line_count <> 0, true)),
u AS (SELECT o.object_key, o.batch, o.input, max(o.line_count) AS line_count
      FROM o JOIN i ON o.input = i.input AND o.ext = i.ext WHERE o.batch <> '' GROUP BY ALL),
agg AS (SELECT batch, input, count(*) AS n_objects, coalesce(sum(line_count), 0) AS n_lines FROM u GROUP BY ALL)
SELECT b.batch, i.input, coalesce(agg.n_objects, 0) AS n_objects, CAST(coalesce(agg.n_lines, 0) AS BIGINT) AS n_lines,
       CASE WHEN coalesce(agg.n_objects, 0) > 0 THEN 'PRESENT' ELSE 'MISSING' END AS status
FROM b CROSS JOIN i LEFT JOIN agg ON agg.batch = b.batch AND agg.input = i.input
