-- Long-short returns following the direction call per symbol and fold.
WITH r AS (SELECT symbol, fold, CASE WHEN direction_prob > 0.5 THEN target_return ELSE -target_return END AS pnl
           FROM prediction_log WHERE target_return IS NOT NULL)
SELECT symbol, fold, avg(pnl) AS avg_return_per_signal, sum(pnl) AS total_return,
       avg(pnl) / (stddev_pop(pnl) + 1e-8) * sqrt(252) AS sharpe_approx
FROM r GROUP BY 1, 2
