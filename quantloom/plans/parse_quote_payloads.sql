-- Bars parsed from refresh responses; the newest request wins per (symbol, date).
WITH p AS (
  SELECT payload_id, symbol, requested_at, TRY_CAST(payload AS JSON) AS j FROM quote_payloads),
v AS (
  SELECT payload_id, symbol, requested_at, unnest(CAST(j->'values' AS JSON[])) AS e
  FROM p WHERE j IS NOT NULL AND json_type(j->'values') = 'ARRAY'),
n AS (
  SELECT payload_id, symbol, requested_at,
         CAST(substr(e->>'datetime', 1, 10) AS DATE) AS date,
         CASE WHEN regexp_full_match(e->>'open', '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(e->>'open' AS DOUBLE) END AS open,
         CASE WHEN regexp_full_match(e->>'high', '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(e->>'high' AS DOUBLE) END AS high,
         CASE WHEN regexp_full_match(e->>'low', '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(e->>'low' AS DOUBLE) END AS low,
         CASE WHEN regexp_full_match(e->>'close', '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(e->>'close' AS DOUBLE) END AS close,
         CASE WHEN regexp_full_match(e->>'volume', '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(e->>'volume' AS DOUBLE) END AS volume
  FROM v)
SELECT symbol, date, open, high, low, close, volume, requested_at, payload_id
FROM n
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY requested_at DESC, payload_id DESC) = 1
