-- Price momentum over 5, 20 and 60 stored bars.
WITH b AS ({{bar_store}})
SELECT symbol, date,
       close / NULLIF(lag(close, 5) OVER w, 0) - 1 AS momentum_5d,
       close / NULLIF(lag(close, 20) OVER w, 0) - 1 AS momentum_20d,
       close / NULLIF(lag(close, 60) OVER w, 0) - 1 AS momentum_60d
FROM b WINDOW w AS (PARTITION BY symbol ORDER BY date)
