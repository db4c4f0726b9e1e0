-- Across-fold mean, spread and range of the main metrics per symbol.
WITH c AS ({{classification_metrics}}), a AS ({{roc_auc}}), b AS ({{brier_score}}),
h AS ({{high_confidence_accuracy}}), s AS ({{strategy_returns}}),
f AS (SELECT c.symbol, c.fold, c.accuracy, a.roc_auc, b.brier_score, c.f1, s.avg_return_per_signal,
             s.sharpe_approx, h.high_conf_accuracy
      FROM c JOIN a USING (symbol, fold) JOIN b USING (symbol, fold) JOIN h USING (symbol, fold)
      LEFT JOIN s USING (symbol, fold)),
l AS (UNPIVOT f ON accuracy, roc_auc, brier_score, f1, avg_return_per_signal, sharpe_approx, high_conf_accuracy
      INTO NAME metric VALUE v),
nf AS (SELECT symbol, count(*) AS n_folds FROM f GROUP BY 1)
SELECT symbol, metric, round_even(avg(v), 4) AS mean, round_even(stddev_pop(v), 4) AS std,
       round_even(min(v), 4) AS min, round_even(max(v), 4) AS max, n_folds
FROM l JOIN nf USING (symbol) GROUP BY symbol, metric, n_folds
