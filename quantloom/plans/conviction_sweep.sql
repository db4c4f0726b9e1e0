-- Accuracy, count and share of calls beyond each conviction threshold per symbol.
WITH l AS (SELECT * FROM prediction_log WHERE target_direction IS NOT NULL),
t AS (SELECT unnest([0.55, 0.60, 0.65, 0.70]) AS threshold),
tot AS (SELECT symbol, count(*) AS n_all FROM l GROUP BY 1),
s AS (SELECT l.symbol, t.threshold, count(*) AS n,
             avg(CASE WHEN (direction_prob > 0.5) = (target_direction = 1) THEN 1.0 ELSE 0.0 END) AS accuracy
      FROM l, t WHERE direction_prob > t.threshold OR direction_prob < 1 - t.threshold
      GROUP BY 1, 2)
SELECT s.symbol, CAST(s.threshold AS DOUBLE) AS threshold, n, accuracy, n / n_all AS share
FROM s JOIN tot USING (symbol) WHERE n >= 5
