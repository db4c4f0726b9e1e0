-- Newest 250 (target) or 60 (other) bars per symbol up to 2026-06-24.
WITH b AS (SELECT * FROM ({{bar_store}}) WHERE date <= DATE '2026-06-24'),
r AS (SELECT b.*, i.role, CAST(row_number() OVER (PARTITION BY b.symbol ORDER BY b.date DESC) - 1 AS INTEGER) AS age
      FROM b LEFT JOIN instruments i USING (symbol)),
k AS (SELECT * FROM r WHERE age < CASE WHEN role = 'target' THEN 250 ELSE 60 END),
n AS (SELECT symbol, count(*) AS have FROM k GROUP BY 1)
SELECT symbol, age, date, open, high, low, close FROM k JOIN n USING (symbol)
WHERE role IS DISTINCT FROM 'target' OR have >= 50
