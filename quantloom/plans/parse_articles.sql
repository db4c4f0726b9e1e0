-- Articles of the usable search responses, in response order.
WITH p AS (SELECT * EXCLUDE (payload), TRY_CAST(payload AS JSON) AS j FROM news_payloads),
a AS (SELECT *, CAST(j->'articles' AS JSON[]) AS list FROM p WHERE json_type(j->'articles') = 'ARRAY'),
e AS (SELECT payload_id, query, query_date, language, fetched_at,
             unnest(list) AS e, unnest(range(len(list))) AS i FROM a)
SELECT payload_id, CAST(i AS INT) AS position, TRY_CAST(e->>'id' AS BIGINT) AS article_id, query, query_date,
  coalesce(e->>'language', language) AS language, coalesce(e->'source'->>'name', e->>'domain') AS source_name,
  e->>'author' AS author, coalesce(e->>'title', '') AS title, coalesce(e->>'description', '') AS description,
  e->>'url' AS url,
  coalesce(try_strptime(e->>'publishedAt', '%Y-%m-%dT%H:%M:%SZ'), try_strptime(e->>'seendate', '%Y%m%dT%H%M%SZ'))
    AS published_at,
  fetched_at
FROM e
