-- Direction accuracy and count per predicted regime, per symbol and fold.
SELECT symbol, fold, regime,
       avg(CASE WHEN (direction_prob > 0.5) = (target_direction = 1) THEN 1.0 ELSE 0.0 END) AS accuracy,
       count(*) AS n
FROM prediction_log WHERE target_direction IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) >= 5
