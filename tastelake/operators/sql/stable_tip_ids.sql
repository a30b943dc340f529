WITH s AS (
  SELECT *, concat_ws(chr(31),
           CASE WHEN business_id IS NULL THEN 'N' ELSE 'V' || business_id END,
           CASE WHEN user_id IS NULL THEN 'N' ELSE 'V' || user_id END,
           CASE WHEN text IS NULL THEN 'N' ELSE 'V' || text END,
           CASE WHEN date IS NULL THEN 'N' ELSE 'V' || date END) AS s
  FROM tips),
k AS (SELECT *, row_number() OVER (PARTITION BY s) AS k FROM s)
SELECT business_id, user_id, text, date, sha256(s || '#' || CAST(k AS VARCHAR)) AS tip_id FROM k
