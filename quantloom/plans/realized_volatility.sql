-- Twenty-bar annualised realised volatility of daily returns.
WITH b AS ({{bar_store}}),
r AS (SELECT symbol, date, close / NULLIF(lag(close) OVER w, 0) - 1 AS dr
      FROM b WINDOW w AS (PARTITION BY symbol ORDER BY date))
SELECT symbol, date,
       CASE WHEN count(dr) OVER w = 20 THEN stddev_samp(dr) OVER w * sqrt(252) END AS realized_vol_20d
FROM r WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
