-- Mean squared error of the up-probability per symbol and fold.
SELECT symbol, fold, avg(power(direction_prob - target_direction, 2)) AS brier_score
FROM prediction_log WHERE target_direction IS NOT NULL GROUP BY 1, 2
