-- Stored signals merged with the latest fresh score per (symbol, signal_date).
WITH u AS (
  SELECT * FROM signal_updates
  QUALIFY row_number() OVER (PARTITION BY symbol, signal_date ORDER BY scored_at DESC, update_id DESC) = 1)
SELECT coalesce(u.symbol, h.symbol) AS symbol, coalesce(u.signal_date, h.signal_date) AS signal_date,
  CASE WHEN u.symbol IS NOT NULL THEN u.bias_score ELSE h.bias_score END AS bias_score,
  CASE WHEN u.symbol IS NOT NULL THEN u.direction_probability ELSE h.direction_probability END AS direction_probability,
  CASE WHEN u.symbol IS NOT NULL THEN u.expected_move_pct ELSE h.expected_move_pct END AS expected_move_pct,
  CASE WHEN u.symbol IS NOT NULL THEN u.confidence ELSE h.confidence END AS confidence,
  CASE WHEN u.symbol IS NOT NULL THEN u.confidence_label ELSE h.confidence_label END AS confidence_label,
  CASE WHEN u.symbol IS NOT NULL THEN u.regime ELSE h.regime END AS regime,
  CASE WHEN u.symbol IS NOT NULL THEN u.regime_probability ELSE h.regime_probability END AS regime_probability,
  CASE WHEN u.symbol IS NOT NULL THEN coalesce(u.bullish_drivers, []) ELSE h.bullish_drivers END AS bullish_drivers,
  CASE WHEN u.symbol IS NOT NULL THEN coalesce(u.bearish_drivers, []) ELSE h.bearish_drivers END AS bearish_drivers,
  CASE WHEN u.symbol IS NOT NULL THEN u.member_probs ELSE h.member_probs END AS member_probs,
  CASE WHEN u.symbol IS NOT NULL THEN u.model_version ELSE h.model_version END AS model_version,
  h.actual_return, h.actual_direction, h.was_correct,
  CASE WHEN u.symbol IS NOT NULL THEN u.scored_at ELSE h.updated_at END AS updated_at
FROM signal_history h FULL OUTER JOIN u ON u.symbol = h.symbol AND u.signal_date = h.signal_date
