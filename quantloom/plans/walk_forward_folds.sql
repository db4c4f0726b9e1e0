-- Walk-forward fold calendar per target symbol: 91-day strides from 2022-01-01.
WITH s AS ({{target_spine}}),
lst AS (SELECT symbol, max(date) AS last FROM s GROUP BY 1),
f AS (SELECT symbol, last, k AS fold, DATE '2022-01-01' + CAST(91 * k AS INTEGER) AS test_start
      FROM lst, range(0, 100) r(k)
      WHERE DATE '2022-01-01' + CAST(91 * k AS INTEGER) < last),
g AS (SELECT symbol, fold, test_start, least(test_start + 90, last) AS test_end FROM f),
c AS (
  SELECT g.symbol, CAST(g.fold AS INTEGER) AS fold, g.test_start, g.test_end,
         (SELECT count(*) FROM s WHERE s.symbol = g.symbol AND s.date < g.test_start) AS n_train,
         (SELECT count(*) FROM s WHERE s.symbol = g.symbol AND s.date BETWEEN g.test_start AND g.test_end) AS n_test
  FROM g)
SELECT * FROM c WHERE n_train >= 250 AND n_test >= 10
