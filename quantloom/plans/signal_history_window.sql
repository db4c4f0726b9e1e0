-- Pro-tier 30-day signal history as of 2026-06-24.
SELECT symbol, signal_date, bias_score, direction_probability, confidence_label, regime, was_correct
FROM signal_history WHERE signal_date >= DATE '2026-06-24' - 30
