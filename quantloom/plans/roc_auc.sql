-- Exact ROC AUC per symbol and fold by pairing every positive with every negative.
WITH l AS (SELECT symbol, fold, direction_prob AS p, target_direction AS y FROM prediction_log
           WHERE target_direction IS NOT NULL),
k AS (SELECT symbol, fold, count(*) FILTER (WHERE y = 1) AS np, count(*) FILTER (WHERE y = 0) AS nn FROM l GROUP BY 1, 2),
pr AS (SELECT a.symbol, a.fold,
              sum(CASE WHEN a.p > b.p THEN 1.0 WHEN a.p = b.p THEN 0.5 ELSE 0 END) AS wins
       FROM l a JOIN l b ON a.symbol = b.symbol AND a.fold = b.fold AND a.y = 1 AND b.y = 0
       GROUP BY 1, 2)
SELECT k.symbol, k.fold, CASE WHEN np > 0 AND nn > 0 THEN wins / (np * nn) ELSE 0.5 END AS roc_auc
FROM k LEFT JOIN pr USING (symbol, fold)
