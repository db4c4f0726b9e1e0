-- Fifty-bar against two-hundred-bar average per symbol and day.
WITH b AS ({{bar_store}}),
m AS (SELECT symbol, date, count(close) OVER w200 AS n,
             avg(CAST(close AS DECIMAL(20, 8))) OVER w50 AS f, avg(CAST(close AS DECIMAL(20, 8))) OVER w200 AS s
      FROM b WINDOW w50 AS (PARTITION BY symbol ORDER BY date ROWS 49 PRECEDING),
                    w200 AS (PARTITION BY symbol ORDER BY date ROWS 199 PRECEDING))
SELECT symbol, date, CASE WHEN n = 200 THEN CASE WHEN f > s THEN 'bullish' ELSE 'bearish' END END AS cross FROM m
