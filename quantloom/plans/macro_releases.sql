-- Naive forecast, surprise and standardised surprise of every macro release.
WITH t AS ({{macro_transform}}),
f AS (SELECT indicator, date, measure,
             avg(measure) OVER (PARTITION BY indicator ORDER BY date ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS forecast
      FROM t),
s AS (SELECT *, measure - forecast AS surprise FROM f),
z AS (SELECT *,
             count(surprise) OVER p AS n_prev, stddev_samp(surprise) OVER p AS sd_prev
      FROM s WINDOW p AS (PARTITION BY indicator ORDER BY date ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING))
SELECT indicator, date AS release_date, measure AS actual, forecast, surprise,
       CASE WHEN n_prev >= 3 AND sd_prev <> 0 THEN surprise / sd_prev END AS surprise_std
FROM z WHERE surprise IS NOT NULL
