-- Accuracy and count of calls with p > 0.65 or p < 0.35 per symbol and fold.
SELECT symbol, fold,
       avg(CASE WHEN (direction_prob > 0.5) = (target_direction = 1) THEN 1.0 ELSE 0.0 END)
         FILTER (WHERE direction_prob > 0.65 OR direction_prob < 0.35) AS high_conf_accuracy,
       count(*) FILTER (WHERE direction_prob > 0.65 OR direction_prob < 0.35) AS high_conf_n
FROM prediction_log WHERE target_direction IS NOT NULL GROUP BY 1, 2
