WITH w AS (SELECT business_id, lower(unnest(regexp_extract_all(text, '\p{L}+'))) AS word FROM reviews WHERE business_id IS NOT NULL AND text IS NOT NULL),
c AS (SELECT business_id, word, count(*) AS n FROM w GROUP BY ALL),
t AS (SELECT business_id, sum(n) AS total FROM c GROUP BY business_id),
d AS (SELECT word, count(*) AS df FROM c GROUP BY word),
nd AS (SELECT count(*) AS n_docs FROM t),
s AS (SELECT c.business_id, c.word, (c.n / t.total) * ln(nd.n_docs / d.df) AS score
      FROM c JOIN t ON c.business_id = t.business_id JOIN d ON c.word = d.word, nd),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY business_id ORDER BY score DESC, word) AS INTEGER) AS rank FROM s)
SELECT business_id, rank, word, score FROM k WHERE rank <= 5
