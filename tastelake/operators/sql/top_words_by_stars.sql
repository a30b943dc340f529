WITH w AS (SELECT stars, lower(unnest(regexp_extract_all(text, '\p{L}+'))) AS word FROM reviews WHERE stars IS NOT NULL AND text IS NOT NULL),
c AS (SELECT stars, word, count(*) AS n FROM w GROUP BY ALL),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY stars ORDER BY n DESC, word) AS INTEGER) AS rank FROM c)
SELECT stars, rank, word, n FROM k WHERE rank <= 20
