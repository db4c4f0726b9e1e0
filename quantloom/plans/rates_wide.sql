-- The ten named rate series side by side per date.
WITH o AS ({{parse_observations}})
SELECT date,
  max(CASE WHEN series_id = 'us_2y_yield' THEN value END) AS us_2y_yield,
  max(CASE WHEN series_id = 'us_5y_yield' THEN value END) AS us_5y_yield,
  max(CASE WHEN series_id = 'us_10y_yield' THEN value END) AS us_10y_yield,
  max(CASE WHEN series_id = 'us_30y_yield' THEN value END) AS us_30y_yield,
  max(CASE WHEN series_id = 'us_10y_real_yield' THEN value END) AS us_10y_real_yield,
  max(CASE WHEN series_id = 'us_10y_breakeven' THEN value END) AS us_10y_breakeven,
  max(CASE WHEN series_id = 'us_5y_breakeven' THEN value END) AS us_5y_breakeven,
  max(CASE WHEN series_id = 'fed_funds_rate' THEN value END) AS fed_funds_rate,
  max(CASE WHEN series_id = 'ted_spread' THEN value END) AS ted_spread,
  max(CASE WHEN series_id = 'high_yield_spread' THEN value END) AS high_yield_spread
FROM o
WHERE series_id IN ('us_2y_yield', 'us_5y_yield', 'us_10y_yield', 'us_30y_yield', 'us_10y_real_yield',
                    'us_10y_breakeven', 'us_5y_breakeven', 'fed_funds_rate', 'ted_spread', 'high_yield_spread')
GROUP BY date
