-- Dollar index returns on its calendar, EUR/USD and USD/JPY returns carried onto it.
WITH b AS ({{bar_store}}),
r AS (SELECT symbol, date, close / NULLIF(lag(close) OVER w, 0) - 1 AS r1,
             close / NULLIF(lag(close, 5) OVER w, 0) - 1 AS r5
      FROM b WHERE symbol IN ('dxy', 'eurusd', 'usdjpy')
      WINDOW w AS (PARTITION BY symbol ORDER BY date)),
h AS (SELECT count(*) FILTER (WHERE symbol = 'dxy') > 0 AS has_dxy FROM r),
cal AS (SELECT DISTINCT r.date, h.has_dxy FROM r, h
        WHERE (h.has_dxy AND r.symbol = 'dxy') OR (NOT h.has_dxy AND r.symbol = 'eurusd')),
j AS (SELECT cal.date,
             CASE WHEN cal.has_dxy THEN d.r1 ELSE -e.r1 END AS dxy_return,
             CASE WHEN cal.has_dxy THEN d.r5 ELSE -e.r5 END AS dxy_5d_momentum,
             e.r1 AS e1, u.r1 AS u1
      FROM cal
      LEFT JOIN r d ON d.symbol = 'dxy' AND d.date = cal.date
      LEFT JOIN r e ON e.symbol = 'eurusd' AND e.date = cal.date
      LEFT JOIN r u ON u.symbol = 'usdjpy' AND u.date = cal.date)
SELECT date, dxy_return, dxy_5d_momentum,
       coalesce(last_value(e1 IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS eurusd_return,
       coalesce(last_value(u1 IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS usdjpy_return
FROM j
