-- Five-bar forward return and direction.
WITH b AS ({{bar_store}}),
r AS (SELECT symbol, date, close / NULLIF(lag(close) OVER w, 0) - 1 AS dr
      FROM b WINDOW w AS (PARTITION BY symbol ORDER BY date)),
f AS (SELECT symbol, date,
             CASE WHEN count(dr) OVER a = 5 THEN sum(dr) OVER a END AS target_weekly_return
      FROM r WINDOW a AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING))
SELECT symbol, date, target_weekly_return,
       CAST(CASE WHEN target_weekly_return > 0 THEN 1 WHEN target_weekly_return <= 0 THEN 0 END AS INTEGER) AS target_weekly_direction
FROM f
