-- Realised outcome of each stored signal from the closes of its date.
WITH b AS ({{bar_store}}),
r AS (SELECT symbol, date, close / lag(close) OVER (PARTITION BY symbol ORDER BY date) - 1 AS r FROM b)
SELECT h.symbol, h.signal_date,
  CASE WHEN h.actual_return IS NOT NULL THEN h.actual_return ELSE r.r END AS actual_return,
  CASE WHEN h.actual_return IS NOT NULL THEN h.actual_direction ELSE r.r > 0 END AS actual_direction,
  CASE WHEN h.actual_return IS NOT NULL THEN h.was_correct
       WHEN r.r IS NOT NULL THEN (h.direction_probability > 0.5) = (r.r > 0) END AS was_correct
FROM signal_history h LEFT JOIN r ON r.symbol = h.symbol AND r.date = h.signal_date
