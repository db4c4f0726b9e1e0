-- Fourteen-bar RSI from simple average gains and losses.
WITH b AS ({{bar_store}}),
c AS (SELECT symbol, date, coalesce(close - lag(close) OVER w, 0) AS ch
      FROM b WINDOW w AS (PARTITION BY symbol ORDER BY date)),
g AS (SELECT symbol, date, count(*) OVER w AS n,
             avg(greatest(ch, 0)) OVER w AS g, avg(greatest(-ch, 0)) OVER w AS l
      FROM c WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW))
SELECT symbol, date, CASE WHEN n = 14 AND l <> 0 THEN 100 - 100 / (1 + g / l) END AS rsi_14 FROM g
