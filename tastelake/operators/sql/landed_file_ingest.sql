WITH i AS (SELECT * FROM (VALUES ('business', 'csv'), ('checkin', 'csv'), ('tip', 'csv'), ('review', 'json'), ('user', 'json')) t(input, ext)),
o AS (SELECT object_key, line_count, regexp_extract(object_key, '^raw/([^/]+)/([^/]+)/([^/]+)\.([^/.]+)$', 1) AS batch,
             regexp_extract(object_key, '^raw/([^/]+)/([^/]+)/([^/]+)\.([^/.]+)$', 2) AS input, regexp_extract(object_key, '^raw/([^/]+)/([^/]+)/([^/]+)\.([^/.]+)$', 4) AS ext
      FROM landed_files WHERE size_bytes > 0 AND coalesce(line_count <> 0, true)),
u AS (SELECT o.object_key, o.batch, o.input, max(o.line_count) AS line_count
      FROM o JOIN i ON o.input = i.input AND o.ext = i.ext WHERE o.batch <> '' GROUP BY ALL)
SELECT object_key, batch, input, line_count FROM u
