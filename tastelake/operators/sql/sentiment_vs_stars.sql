WITH t AS (SELECT stars, text, row_number() OVER () AS tid FROM reviews WHERE text IS NOT NULL AND stars IS NOT NULL),
w AS (SELECT tid, lower(unnest(regexp_extract_all(text, '\p{L}+'))) AS word FROM t),
s AS (SELECT w.tid, avg(l.weight) AS score FROM w JOIN sentiment_words l ON w.word = lower(l.word) GROUP BY w.tid)
SELECT t.stars, count(*) AS n_texts, avg(coalesce(s.score, 0.0)) AS mean_score FROM t LEFT JOIN s ON t.tid = s.tid GROUP BY t.stars
