-- Thirty-day settled hit rate per symbol as of 2026-06-24.
WITH a AS (
  SELECT symbol,
         count(*) FILTER (WHERE signal_date >= DATE '2026-06-24' - 30 AND was_correct IS NOT NULL) AS total,
         count(*) FILTER (WHERE signal_date >= DATE '2026-06-24' - 30 AND was_correct) AS correct
  FROM signal_history GROUP BY 1)
SELECT symbol, total, correct, round_even(coalesce(correct / NULLIF(total, 0), 0), 4) AS accuracy FROM a
