-- Newest weekly outlook per symbol.
SELECT symbol, outlook_id, week_start, daily_forecasts, narrative, risk_events FROM weekly_outlooks
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY week_start DESC, created_at DESC, outlook_id DESC) = 1
