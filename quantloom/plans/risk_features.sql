-- VIX, equity, oil and silver moves aligned to each target's calendar.
WITH b AS ({{bar_store}}), s AS ({{target_spine}}),
r AS (SELECT symbol, date, close, close / NULLIF(lag(close) OVER (PARTITION BY symbol ORDER BY date), 0) - 1 AS r1
      FROM b WHERE symbol IN ('vix', 'silver_spot', 'spx', 'crude_oil')),
h AS (SELECT count(*) FILTER (WHERE symbol = 'vix') > 0 AS has_vix,
             count(*) FILTER (WHERE symbol = 'silver_spot') > 0 AS has_silver FROM r),
j AS (SELECT s.symbol, s.date, v.close AS vix_c, g.close AS silver_c, x.r1 AS spx_r, o.r1 AS oil_r
      FROM s
      LEFT JOIN r v ON v.symbol = 'vix' AND v.date = s.date
      LEFT JOIN r g ON g.symbol = 'silver_spot' AND g.date = s.date
      LEFT JOIN r x ON x.symbol = 'spx' AND x.date = s.date
      LEFT JOIN r o ON o.symbol = 'crude_oil' AND o.date = s.date),
c AS (SELECT symbol, date,
             last_value(vix_c IGNORE NULLS) OVER w AS vix_l,
             last_value(silver_c IGNORE NULLS) OVER w AS silver_l,
             coalesce(last_value(spx_r IGNORE NULLS) OVER w, 0) AS spx_return,
             coalesce(last_value(oil_r IGNORE NULLS) OVER w, 0) AS oil_return
      FROM j WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT symbol, date,
       CASE WHEN h.has_vix THEN vix_l / NULLIF(lag(vix_l) OVER w, 0) - 1 ELSE 0 END AS vix_change,
       spx_return, oil_return,
       CASE WHEN h.has_silver THEN silver_l / NULLIF(lag(silver_l) OVER w, 0) - 1 ELSE 0 END AS silver_return
FROM c, h WINDOW w AS (PARTITION BY symbol ORDER BY date)
