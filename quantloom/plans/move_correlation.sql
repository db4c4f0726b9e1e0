-- Pearson correlation of predicted and realised returns per symbol and fold.
WITH a AS (
  SELECT symbol, fold,
         count(*) FILTER (WHERE expected_move IS NOT NULL AND target_return IS NOT NULL) AS n,
         covar_pop(expected_move, target_return) AS cv,
         stddev_pop(CASE WHEN target_return IS NOT NULL THEN expected_move END) AS sm,
         stddev_pop(CASE WHEN expected_move IS NOT NULL THEN target_return END) AS sr
  FROM prediction_log GROUP BY 1, 2)
SELECT symbol, fold, CASE WHEN n <= 2 THEN 0.0 ELSE cv / NULLIF(sm * sr, 0) END AS move_correlation FROM a
