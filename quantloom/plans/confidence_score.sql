-- Confidence score and label of each prediction.
WITH s AS (
  SELECT prediction_id,
    round_even(least(greatest(
      0.4 * (1 - least(greatest(sqrt(list_aggregate(list_transform(member_probs, lambda x: power(x - list_avg(member_probs), 2)), 'avg')) / 0.15, 0), 1))
      + 0.35 * 2 * abs(list_avg(member_probs) - 0.5)
      + 0.25 * list_max(regime_probs), 0), 1), 3) AS confidence
  FROM prediction_log)
SELECT prediction_id, confidence,
       CASE WHEN confidence >= 0.70 THEN 'high' WHEN confidence >= 0.45 THEN 'medium' ELSE 'low' END AS confidence_label
FROM s
