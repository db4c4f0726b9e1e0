-- Daily yield and curve changes on the dollar calendar, without filling.
WITH cal AS (SELECT date FROM ({{dollar_features}})),
o AS ({{parse_observations}}),
l AS (SELECT cal.date,
             max(CASE WHEN o.series_id = 'us_2y_yield' THEN o.value END) AS y2,
             max(CASE WHEN o.series_id = 'us_10y_yield' THEN o.value END) AS y10,
             max(CASE WHEN o.series_id = 'us_10y_real_yield' THEN o.value END) AS ry,
             max(CASE WHEN o.series_id = 'us_10y_breakeven' THEN o.value END) AS be
      FROM cal LEFT JOIN o ON o.date = cal.date GROUP BY cal.date)
SELECT date,
       y2 - lag(y2) OVER w AS yield_2y_change,
       y10 - lag(y10) OVER w AS yield_10y_change,
       ry - lag(ry) OVER w AS real_yield_change,
       be - lag(be) OVER w AS breakeven_change,
       (y10 - y2) - (lag(y10) OVER w - lag(y2) OVER w) AS curve_2s10s_change
FROM l WINDOW w AS (ORDER BY date)
