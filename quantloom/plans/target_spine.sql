-- Bar-store dates of the target-role instruments.
SELECT symbol, date FROM ({{bar_store}})
WHERE symbol IN (SELECT symbol FROM instruments WHERE role = 'target')
