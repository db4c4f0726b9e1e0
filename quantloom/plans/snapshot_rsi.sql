-- Snapshot RSI over 14 and 7 changes, averaging up and down days separately.
WITH b AS ({{bar_store}}),
c AS (SELECT symbol, date, close, close - lag(close) OVER (PARTITION BY symbol ORDER BY date) AS ch FROM b),
a AS (SELECT symbol, date,
        count(close) OVER w15 AS n15, coalesce(avg(CASE WHEN ch > 0 THEN ch END) OVER w14, 0) AS g14,
        coalesce(avg(CASE WHEN ch < 0 THEN -ch END) OVER w14, 0.001) AS l14,
        count(close) OVER w8 AS n8, coalesce(avg(CASE WHEN ch > 0 THEN ch END) OVER w7, 0) AS g7,
        coalesce(avg(CASE WHEN ch < 0 THEN -ch END) OVER w7, 0.001) AS l7
      FROM c WINDOW w15 AS (PARTITION BY symbol ORDER BY date ROWS 14 PRECEDING),
                    w14 AS (PARTITION BY symbol ORDER BY date ROWS 13 PRECEDING),
                    w8 AS (PARTITION BY symbol ORDER BY date ROWS 7 PRECEDING),
                    w7 AS (PARTITION BY symbol ORDER BY date ROWS 6 PRECEDING))
SELECT symbol, date,
       CASE WHEN n15 = 15 THEN round_even(100 - 100 / (1 + g14 / l14), 1) END AS rsi_14,
       CASE WHEN n8 = 8 THEN round_even(100 - 100 / (1 + g7 / l7), 1) END AS rsi_7
FROM a
