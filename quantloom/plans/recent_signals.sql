-- Newest ten signals per symbol of the 30 days up to 2026-06-24.
SELECT symbol, CAST(rk AS INTEGER) AS rank, signal_date, bias_score, regime FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY signal_date DESC) AS rk
  FROM signal_history WHERE signal_date >= DATE '2026-06-24' - 30) WHERE rk <= 10
