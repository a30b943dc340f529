SELECT stars, count(*) AS n_rows, count(*) FILTER (WHERE text IS NULL) AS n_null_text,
       count(*) FILTER (WHERE regexp_full_match(text, '\s*')) AS n_blank_text,
       avg(length(text)) AS mean_chars, max(length(text)) AS max_chars
FROM reviews GROUP BY stars
