-- MACD of weight-normalised 12/26 EMAs over the full history, and its change.
WITH b AS (
  SELECT symbol, date, close, row_number() OVER (PARTITION BY symbol ORDER BY date) AS rn
  FROM ({{bar_store}})),
e AS (
  SELECT t.symbol, t.date, t.rn,
         sum(power(11.0 / 13.0, t.rn - j.rn) * j.close)
           / sum(CASE WHEN j.close IS NOT NULL THEN power(11.0 / 13.0, t.rn - j.rn) END) AS ema_fast,
         sum(power(25.0 / 27.0, t.rn - j.rn) * j.close)
           / sum(CASE WHEN j.close IS NOT NULL THEN power(25.0 / 27.0, t.rn - j.rn) END) AS ema_slow
  FROM b t JOIN b j ON j.symbol = t.symbol AND j.rn <= t.rn
  GROUP BY 1, 2, 3),
m AS (SELECT symbol, date, rn, ema_fast - ema_slow AS macd FROM e)
SELECT symbol, date, macd, macd - lag(macd) OVER (PARTITION BY symbol ORDER BY rn) AS macd_slope FROM m
