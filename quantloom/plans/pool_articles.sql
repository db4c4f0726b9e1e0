-- Each day's pool: first 50 English results of the four core queries.
WITH a AS (
  SELECT DISTINCT * FROM news_articles
  WHERE language = 'en' AND query IN ('gold price', 'federal reserve', 'inflation', 'geopolitical')),
k AS (
  SELECT * FROM a
  QUALIFY row_number() OVER (PARTITION BY query, query_date ORDER BY position, article_id, fetched_at,
                                                     title NULLS FIRST, description NULLS FIRST) <= 50)
SELECT query_date,
       CAST(row_number() OVER (PARTITION BY query_date ORDER BY
            CASE query WHEN 'gold price' THEN 1 WHEN 'federal reserve' THEN 2 WHEN 'inflation' THEN 3 ELSE 4 END,
            position, article_id, fetched_at, title NULLS FIRST, description NULLS FIRST) - 1 AS INTEGER) AS pool_order,
       query, position, article_id, title, description
FROM k
