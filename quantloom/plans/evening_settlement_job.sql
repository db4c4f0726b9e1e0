-- Merged signals settled over the refreshed bars, with the next day's outcome.
WITH s AS ({{upsert_signals}}), stored AS ({{bar_store}}), fresh AS ({{parse_quote_payloads}}),
b AS (
  SELECT coalesce(s.symbol, f.symbol) AS symbol, coalesce(s.date, f.date) AS date,
    CASE WHEN f.symbol IS NOT NULL AND (s.symbol IS NULL OR f.date >= DATE '2026-06-27') THEN f.close ELSE s.close END AS close
  FROM stored s FULL OUTER JOIN fresh f ON f.symbol = s.symbol AND f.date = s.date),
r AS (SELECT symbol, date, close / nullif(lag(close) OVER w, 0) - 1 AS r, lead(close) OVER w / nullif(close, 0) - 1 AS next_return
      FROM b WINDOW w AS (PARTITION BY symbol ORDER BY date))
SELECT s.symbol, s.signal_date, s.direction_probability,
  CASE WHEN s.actual_return IS NULL AND r.r IS NOT NULL THEN r.r ELSE s.actual_return END AS actual_return,
  CASE WHEN s.actual_return IS NULL AND r.r IS NOT NULL THEN r.r > 0 ELSE s.actual_direction END AS actual_direction,
  CASE WHEN s.actual_return IS NULL AND r.r IS NOT NULL THEN (s.direction_probability > 0.5) = (r.r > 0)
       ELSE s.was_correct END AS was_correct,
  r.next_return, (s.direction_probability > 0.5) = (r.next_return > 0) AS next_correct
FROM s LEFT JOIN r ON r.symbol = s.symbol AND r.date = s.signal_date
