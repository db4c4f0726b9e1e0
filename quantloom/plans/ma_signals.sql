-- Moving averages of 9 to 200 bars with a reading and distance, means rounded half-even exactly.
WITH b AS ({{bar_store}}),
p AS (SELECT unnest([9, 21, 50, 100, 200]) AS period),
m AS (SELECT symbol, date, close,
        count(close) OVER (PARTITION BY symbol ORDER BY date ROWS 8 PRECEDING) AS n9,
        sum(CAST(close AS DECIMAL(20, 8))) OVER (PARTITION BY symbol ORDER BY date ROWS 8 PRECEDING) AS s9,
        count(close) OVER (PARTITION BY symbol ORDER BY date ROWS 20 PRECEDING) AS n21,
        sum(CAST(close AS DECIMAL(20, 8))) OVER (PARTITION BY symbol ORDER BY date ROWS 20 PRECEDING) AS s21,
        count(close) OVER (PARTITION BY symbol ORDER BY date ROWS 49 PRECEDING) AS n50,
        sum(CAST(close AS DECIMAL(20, 8))) OVER (PARTITION BY symbol ORDER BY date ROWS 49 PRECEDING) AS s50,
        count(close) OVER (PARTITION BY symbol ORDER BY date ROWS 99 PRECEDING) AS n100,
        sum(CAST(close AS DECIMAL(20, 8))) OVER (PARTITION BY symbol ORDER BY date ROWS 99 PRECEDING) AS s100,
        count(close) OVER (PARTITION BY symbol ORDER BY date ROWS 199 PRECEDING) AS n200,
        sum(CAST(close AS DECIMAL(20, 8))) OVER (PARTITION BY symbol ORDER BY date ROWS 199 PRECEDING) AS s200
      FROM b),
v AS (SELECT symbol, date, close, period,
        CASE period WHEN 9 THEN n9 WHEN 21 THEN n21 WHEN 50 THEN n50 WHEN 100 THEN n100 ELSE n200 END AS n,
        CAST(CASE period WHEN 9 THEN s9 WHEN 21 THEN s21 WHEN 50 THEN s50 WHEN 100 THEN s100 ELSE s200 END
             * 100000000 AS HUGEINT) AS s
      FROM m, p),
r AS (SELECT *, s // (CAST(period AS HUGEINT) * 1000000) AS q, s % (CAST(period AS HUGEINT) * 1000000) AS rem,
             CAST(period AS HUGEINT) * 1000000 AS d
      FROM v WHERE n = period),
x AS (SELECT symbol, date, close, period,
             (q + CASE WHEN 2 * rem > d OR (2 * rem = d AND q % 2 = 1) THEN 1 ELSE 0 END) / 100.0 AS value
      FROM r)
SELECT symbol, date, CAST(period AS INTEGER) AS period, CAST(value AS DOUBLE) AS value,
       CASE WHEN close > value THEN 'Bullish' ELSE 'Bearish' END AS signal,
       round_even(100 * (close - value) / value, 2) AS distance_pct
FROM x
