WITH d AS (SELECT strftime(delivered_at, '%Y-%m') AS batch, unnest(['review_id', 'user_id', 'business_id', 'stars', 'date']) AS column_name,
                  unnest([review_id, user_id, business_id, stars::VARCHAR, date]) AS value FROM review_deliveries),
f AS (SELECT *, min(batch) OVER (PARTITION BY column_name, value) AS first FROM d),
b AS (SELECT batch, column_name, count(*) AS n_rows, count(*) FILTER (value IS NULL) AS nulls,
             count(*) FILTER (value IS NOT NULL AND first = batch) AS new,
             count(DISTINCT value) FILTER (first = batch) AS new_values FROM f GROUP BY ALL)
SELECT batch, column_name, n_rows, nulls / n_rows AS null_share,
       sum(nulls) OVER before / sum(n_rows) OVER before AS null_share_before,
       CASE WHEN n_rows > nulls THEN new / (n_rows - nulls) END AS new_share,
       (sum(new_values) OVER (PARTITION BY column_name ORDER BY batch))::BIGINT AS n_distinct
FROM b WINDOW before AS (PARTITION BY column_name ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
