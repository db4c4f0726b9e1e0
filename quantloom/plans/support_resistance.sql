-- Twenty-bar support, resistance and pivot per symbol and day (exact decimal percentiles).
WITH b AS ({{bar_store}}),
m AS (SELECT symbol, date, close,
             count(high) OVER w AS nh, count(low) OVER w AS nl, count(close) OVER w AS nc,
             max(high) OVER w AS r2, min(low) OVER w AS s2,
             list_sort(list(CAST(high AS DECIMAL(20, 8))) OVER w) AS hs,
             list_sort(list(CAST(low AS DECIMAL(20, 8))) OVER w) AS ls
      FROM b WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS 19 PRECEDING)),
k AS (SELECT symbol, date, close, nh = 20 AND nl = 20 AND nc = 20 AS ok,
             CAST(round_even(CAST(r2 AS DECIMAL(20, 8)), 2) AS DOUBLE) AS r2,
             CAST(round_even(CAST(s2 AS DECIMAL(20, 8)), 2) AS DOUBLE) AS s2,
             CAST(round_even(hs[15] + (hs[16] - hs[15]) * 0.25, 2) AS DOUBLE) AS r1,
             CAST(round_even(ls[5] + (ls[6] - ls[5]) * 0.75, 2) AS DOUBLE) AS s1
      FROM m)
SELECT symbol, date,
       CASE WHEN ok THEN r2 END AS resistance_2, CASE WHEN ok THEN r1 END AS resistance_1,
       CASE WHEN ok THEN s1 END AS support_1, CASE WHEN ok THEN s2 END AS support_2,
       CASE WHEN ok THEN (q + CASE WHEN 2 * rem > 3000000 OR (2 * rem = 3000000 AND q % 2 = 1) THEN 1 ELSE 0 END) / 100.0 END AS pivot
FROM (SELECT *, t // 3000000 AS q, t % 3000000 AS rem
      FROM (SELECT *, CAST((CAST(r2 AS DECIMAL(20, 8)) + CAST(s2 AS DECIMAL(20, 8)) + CAST(close AS DECIMAL(20, 8)))
                           * 100000000 AS HUGEINT) AS t FROM k))
