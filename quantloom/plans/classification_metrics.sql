-- Accuracy, up/down precision, recall and F1 of direction calls per symbol and fold.
WITH c AS (
  SELECT symbol, fold, count(*) AS n,
         count(*) FILTER (WHERE direction_prob > 0.5 AND target_direction = 1) AS tp,
         count(*) FILTER (WHERE direction_prob > 0.5 AND target_direction = 0) AS fp,
         count(*) FILTER (WHERE direction_prob <= 0.5 AND target_direction = 0) AS tn,
         count(*) FILTER (WHERE direction_prob <= 0.5 AND target_direction = 1) AS fn
  FROM prediction_log WHERE target_direction IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, coalesce(tp / NULLIF(tp + fp, 0), 0) AS pb, coalesce(tp / NULLIF(tp + fn, 0), 0) AS rc FROM c)
SELECT symbol, fold, n, (tp + tn) / n AS accuracy, pb AS precision_bull,
       coalesce(tn / NULLIF(tn + fn, 0), 0) AS precision_bear, rc AS recall,
       coalesce(2 * pb * rc / NULLIF(pb + rc, 0), 0) AS f1
FROM r
