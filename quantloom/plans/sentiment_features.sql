-- News sentiment carried along each target's calendar, 50 by default.
WITH s AS ({{target_spine}}), d AS ({{daily_sentiment}}),
j AS (SELECT s.symbol, s.date, d.geopolitical_tension AS g, d.fed_hawkishness AS f, d.inflation_scare AS i,
             d.risk_off AS r, d.safe_haven_demand AS h
      FROM s LEFT JOIN d ON d.date = s.date)
SELECT symbol, date,
  coalesce(last_value(g IGNORE NULLS) OVER w, 50) AS geopolitical_tension,
  coalesce(last_value(f IGNORE NULLS) OVER w, 50) AS fed_hawkishness,
  coalesce(last_value(i IGNORE NULLS) OVER w, 50) AS inflation_scare,
  coalesce(last_value(r IGNORE NULLS) OVER w, 50) AS risk_off,
  coalesce(last_value(h IGNORE NULLS) OVER w, 50) AS safe_haven_demand
FROM j WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
