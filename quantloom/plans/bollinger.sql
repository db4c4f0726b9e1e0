-- Twenty-bar Bollinger bands and the close's position in them.
-- Bands are exact: closes in units of 1e-8, s = sum, d = 20 * sum of squares - s^2,
-- band = (s +- 2 * sqrt(d)) / 20; a double gives the candidate cent and the half
-- cent above it is compared in integers by squaring, so true ties round to even.
-- The position is the share of the band (from the rounded bands) times 100 in
-- doubles, rounded half-even from the double's exact decimal expansion.
WITH b AS ({{bar_store}}),
m AS (SELECT symbol, date, close, count(close) OVER w AS n, sum(c) OVER w AS s, sum(c * c) OVER w AS q
      FROM (SELECT *, CAST(round(close * 100000000) AS HUGEINT) AS c FROM b)
      WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS 19 PRECEDING)),
k AS (SELECT *, 20 * q - s * s AS d,
             CASE WHEN n = 20 THEN CAST(floor((CAST(s AS DOUBLE) + 2 * sqrt(CAST(20 * q - s * s AS DOUBLE))) / 20000000) AS HUGEINT) END AS uc,
             CASE WHEN n = 20 THEN CAST(floor((CAST(s AS DOUBLE) - 2 * sqrt(CAST(20 * q - s * s AS DOUBLE))) / 20000000) AS HUGEINT) END AS lc
      FROM m),
g AS (SELECT *, (2 * uc + 1) * 10000000 - s AS ug, s - (2 * lc + 1) * 10000000 AS lg FROM k),
c AS (SELECT *,
             CASE WHEN ug < 0 OR 4 * d > ug * ug THEN 1 WHEN 4 * d = ug * ug THEN 0 ELSE -1 END AS ucmp,
             CASE WHEN lg < 0 OR lg * lg < 4 * d THEN -1 WHEN lg * lg = 4 * d THEN 0 ELSE 1 END AS lcmp
      FROM g),
u AS (SELECT symbol, date, close, n,
             CAST(CASE WHEN ucmp > 0 THEN uc + 1 WHEN ucmp < 0 THEN uc WHEN uc % 2 = 0 THEN uc ELSE uc + 1 END AS DOUBLE) / 100 AS upper,
             CAST(CASE WHEN lcmp > 0 THEN lc + 1 WHEN lcmp < 0 THEN lc WHEN lc % 2 = 0 THEN lc ELSE lc + 1 END AS DOUBLE) / 100 AS lower
      FROM c)
SELECT symbol, date,
       CASE WHEN n = 20 THEN upper END AS upper, CASE WHEN n = 20 THEN lower END AS lower,
       CASE WHEN n = 20 THEN CASE WHEN upper = lower THEN 50
            ELSE CAST(round_even(CAST(printf('%.24f', (close - lower) / (upper - lower) * 100) AS DECIMAL(38, 24)), 1) AS DOUBLE) END END AS position
FROM u
