-- Close above the highest high of the previous twenty bars.
WITH b AS ({{bar_store}})
SELECT symbol, date,
       CAST(CASE WHEN count(high) OVER p = 20 AND close > max(high) OVER p THEN 1 ELSE 0 END AS INTEGER) AS breakout_20d
FROM b WINDOW p AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
