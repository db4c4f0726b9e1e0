-- First pooled article of each stripped title per day.
WITH p AS ({{pool_articles}}),
t AS (SELECT query_date, regexp_replace(title, '^\s+|\s+$', '', 'g') AS title, pool_order, article_id, description FROM p)
SELECT query_date, title, pool_order, article_id, coalesce(description, '') AS description
FROM t WHERE title IS NOT NULL AND title <> ''
QUALIFY row_number() OVER (PARTITION BY query_date, title ORDER BY pool_order) = 1
