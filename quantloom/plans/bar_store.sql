-- Cleaned bar store: the newest ingested weekday bar per (symbol, date), NULL prices included.
SELECT symbol, CAST(bar_time AS DATE) AS date, open, high, low, close, volume, ingested_at
FROM price_bars
WHERE dayofweek(CAST(bar_time AS DATE)) NOT IN (0, 6)
QUALIFY row_number() OVER (PARTITION BY symbol, CAST(bar_time AS DATE) ORDER BY ingested_at DESC, close DESC NULLS LAST, open DESC NULLS LAST,
                            high DESC NULLS LAST, low DESC NULLS LAST, volume DESC NULLS LAST) = 1
