WITH outlooks AS (
    SELECT symbol, created_at, outlook_id, try_cast(daily_forecasts AS JSON) AS forecasts FROM weekly_outlooks
), forecasts AS (
    SELECT symbol, created_at, outlook_id, forecasts, unnest(range(1, json_array_length(forecasts)::INT + 1)) AS horizon
    FROM outlooks WHERE forecasts IS NOT NULL
), dated AS (
    SELECT symbol, created_at, outlook_id, horizon::INT AS horizon,
           try_cast(json_extract_string(forecasts, '$[' || (horizon - 1) || '].date') AS DATE) AS date,
           json_extract_string(forecasts, '$[' || (horizon - 1) || '].bias')::DOUBLE AS bias,
           json_extract_string(forecasts, '$[' || (horizon - 1) || '].price_target')::DOUBLE AS price_target
    FROM forecasts
), newest AS (
    SELECT * FROM dated
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY created_at DESC, outlook_id DESC, horizon DESC) = 1
), closes AS (
    SELECT symbol, date, close, lag(close) OVER (PARTITION BY symbol ORDER BY date) AS previous FROM ({{bar_store}})
)
SELECT n.symbol, n.horizon, count(*) AS n, avg(abs(n.price_target / c.close - 1)) AS mean_abs_error,
       avg(((n.bias > 5) = (c.close > c.previous))::INT) AS direction_accuracy
FROM newest n JOIN closes c USING (symbol, date)
WHERE c.close <> 0 AND c.previous <> 0
GROUP BY ALL
