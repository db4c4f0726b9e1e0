-- The exported fields of every merged signal.
SELECT symbol, signal_date, bias_score, direction_probability, expected_move_pct, confidence,
       confidence_label, regime, regime_probability, model_version
FROM ({{upsert_signals}})
