-- Hit rates and average moves of settled signals of the 30 days up to 2026-06-24.
SELECT symbol, count(*) AS total,
       round_even(avg(CASE WHEN was_correct THEN 1.0 ELSE 0.0 END), 4) AS accuracy,
       count(*) FILTER (WHERE confidence >= 0.70) AS high_conf_n,
       round_even(avg(CASE WHEN was_correct THEN 1.0 ELSE 0.0 END) FILTER (WHERE confidence >= 0.70), 4) AS high_conf_accuracy,
       round_even(avg(coalesce(expected_move_pct, 0)), 4) AS avg_expected_move,
       round_even(avg(actual_return), 5) AS avg_actual_return
FROM signal_history WHERE signal_date >= DATE '2026-06-24' - 30 AND was_correct IS NOT NULL
GROUP BY 1
