-- Fifty-bar moving average, its five-row slope and the close's distance from it.
WITH b AS ({{bar_store}}),
m AS (SELECT symbol, date, close,
             CASE WHEN count(close) OVER w = 50 THEN avg(close) OVER w END AS ma_50
      FROM b WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW))
SELECT symbol, date, ma_50,
       (ma_50 - lag(ma_50, 5) OVER w) / NULLIF(lag(ma_50, 5) OVER w, 0) AS ma_50_slope,
       (close - ma_50) / NULLIF(ma_50, 0) AS dist_from_ma50
FROM m WINDOW w AS (PARTITION BY symbol ORDER BY date)
