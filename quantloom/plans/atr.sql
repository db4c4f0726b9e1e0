-- Fourteen-bar average true range and its ratio to the close.
WITH b AS ({{bar_store}}),
t AS (
  SELECT symbol, date, close,
         CASE WHEN lag(close) OVER w IS NULL THEN high - low
              ELSE greatest(high - low, abs(high - lag(close) OVER w), abs(low - lag(close) OVER w)) END AS tr
  FROM b WINDOW w AS (PARTITION BY symbol ORDER BY date)),
a AS (
  SELECT symbol, date, close,
         CASE WHEN count(tr) OVER w = 14 THEN avg(tr) OVER w END AS atr
  FROM t WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW))
SELECT symbol, date, atr, atr / NULLIF(close, 0) AS atr_14 FROM a
