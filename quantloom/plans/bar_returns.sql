-- Daily, overnight and intraday returns and range ratio per symbol and day.
WITH b AS ({{bar_store}})
SELECT symbol, date,
       close / NULLIF(lag(close) OVER w, 0) - 1 AS daily_return,
       (open - lag(close) OVER w) / NULLIF(lag(close) OVER w, 0) AS overnight_return,
       (close - open) / NULLIF(open, 0) AS intraday_return,
       (high - low) / NULLIF(close, 0) AS range_ratio
FROM b WINDOW w AS (PARTITION BY symbol ORDER BY date)
