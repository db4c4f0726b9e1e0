-- Each macro indicator's level transformed into its reported measure.
WITH o AS ({{parse_observations}})
SELECT series_id AS indicator, date, value AS level,
  CASE
    WHEN series_id IN ('CPI', 'Core_CPI', 'PPI', 'PCE', 'Core_PCE')
      THEN 100 * (value / NULLIF(lag(value, 12) OVER w, 0) - 1)
    WHEN series_id = 'NFP' THEN value - lag(value) OVER w
    WHEN series_id = 'Retail_Sales' THEN 100 * (value / NULLIF(lag(value) OVER w, 0) - 1)
    WHEN series_id = 'GDP' THEN 400 * (value / NULLIF(lag(value) OVER w, 0) - 1)
    ELSE value
  END AS measure
FROM o
WHERE series_id IN ('CPI', 'Core_CPI', 'PPI', 'PCE', 'Core_PCE', 'NFP', 'Retail_Sales', 'GDP',
                    'Unemployment', 'ISM_Manufacturing', 'Initial_Claims', 'Consumer_Confidence')
WINDOW w AS (PARTITION BY series_id ORDER BY date)
