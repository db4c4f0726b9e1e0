-- Free-tier signal of 2026-06-24: the signals dated one day earlier.
SELECT symbol, signal_date, bias_score, direction_probability, confidence, confidence_label, regime
FROM signal_history WHERE signal_date = DATE '2026-06-23'
