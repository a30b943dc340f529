WITH t AS (SELECT business_id, text, row_number() OVER () AS tid
           FROM (SELECT business_id, text FROM reviews UNION ALL SELECT business_id, text FROM tips)
           WHERE business_id IS NOT NULL),
w AS (SELECT tid, lower(unnest(regexp_extract_all(text, '\p{L}+'))) AS word FROM t WHERE text IS NOT NULL),
s AS (SELECT w.tid, avg(l.weight) AS score FROM w JOIN sentiment_words l ON w.word = lower(l.word) GROUP BY w.tid),
ts AS (SELECT t.business_id, CASE WHEN t.text IS NOT NULL THEN coalesce(s.score, 0.0) END AS score
       FROM t LEFT JOIN s ON t.tid = s.tid)
SELECT business_id, count(score) AS n_texts, avg(score) AS sentiment FROM ts GROUP BY business_id
