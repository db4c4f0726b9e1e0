-- Next-bar return, direction, absolute return and range labels.
WITH b AS ({{bar_store}}),
t AS (SELECT symbol, date, close,
             lead(close) OVER w / NULLIF(close, 0) - 1 AS target_return,
             (lead(high) OVER w - lead(low) OVER w) / NULLIF(close, 0) AS target_range
      FROM b WINDOW w AS (PARTITION BY symbol ORDER BY date))
SELECT symbol, date, target_return,
       CAST(CASE WHEN target_return > 0 THEN 1 WHEN target_return <= 0 THEN 0 END AS INTEGER) AS target_direction,
       abs(target_return) AS target_abs_return, target_range
FROM t
