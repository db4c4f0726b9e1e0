-- Latest standardised macro surprises carried along each target's calendar.
WITH s AS ({{target_spine}}), m AS ({{macro_releases}}),
j AS (SELECT s.symbol, s.date,
  max(CASE WHEN m.indicator = 'CPI' THEN m.surprise_std END) AS cpi,
  max(CASE WHEN m.indicator = 'NFP' THEN m.surprise_std END) AS nfp,
  max(CASE WHEN m.indicator = 'Core_PCE' THEN m.surprise_std END) AS pce,
  max(CASE WHEN m.indicator = 'ISM_Manufacturing' THEN m.surprise_std END) AS ism,
  max(CASE WHEN m.indicator = 'Retail_Sales' THEN m.surprise_std END) AS retail,
  max(CASE WHEN m.indicator = 'Initial_Claims' THEN m.surprise_std END) AS claims,
  max(CASE WHEN m.indicator = 'Unemployment' THEN m.surprise_std END) AS unemp,
  max(CASE WHEN m.indicator = 'GDP' THEN m.surprise_std END) AS gdp
  FROM s LEFT JOIN m ON m.release_date = s.date GROUP BY 1, 2)
SELECT symbol, date,
  coalesce(last_value(cpi IGNORE NULLS) OVER w, 0) AS cpi_surprise,
  coalesce(last_value(nfp IGNORE NULLS) OVER w, 0) AS nfp_surprise,
  coalesce(last_value(pce IGNORE NULLS) OVER w, 0) AS pce_surprise,
  coalesce(last_value(ism IGNORE NULLS) OVER w, 0) AS ism_surprise,
  coalesce(last_value(retail IGNORE NULLS) OVER w, 0) AS retail_surprise,
  coalesce(last_value(claims IGNORE NULLS) OVER w, 0) AS claims_surprise,
  coalesce(last_value(unemp IGNORE NULLS) OVER w, 0) AS unemployment_surprise,
  coalesce(last_value(gdp IGNORE NULLS) OVER w, 0) AS gdp_surprise
FROM j WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
