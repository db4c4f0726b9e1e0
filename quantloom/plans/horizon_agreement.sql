-- Agreement of daily and weekly up-probabilities and the daily hit rate then.
WITH d AS (SELECT * FROM prediction_log
           QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY prediction_id DESC) = 1),
w AS (SELECT * FROM weekly_prediction_log
      QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY prediction_id DESC) = 1),
p AS (SELECT d.symbol, d.direction_prob AS d, w.direction_prob AS w,
             CAST((d.direction_prob > 0.5) = (d.target_direction = 1) AS INT) AS hit
      FROM d JOIN w USING (symbol, date) WHERE d.target_direction IS NOT NULL),
total AS (SELECT symbol, count(*) AS pairs FROM p GROUP BY symbol),
chosen AS (SELECT symbol, 'agree' AS level, 10 AS least, hit FROM p WHERE (d > 0.5 AND w > 0.5) OR (d < 0.5 AND w < 0.5)
       UNION ALL
       SELECT symbol, 'strong', 5, hit FROM p WHERE (d > 0.6 AND w > 0.6) OR (d < 0.4 AND w < 0.4))
SELECT symbol, level, count(*) AS n, count(*) / any_value(pairs) AS share, sum(hit) / count(*) AS accuracy
FROM chosen JOIN total USING (symbol) GROUP BY symbol, level HAVING count(*) > any_value(least)
