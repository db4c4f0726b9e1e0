SELECT s.symbol, coalesce(e.event_type, 'none') AS event_type, count(*) AS n,
       avg(s.was_correct::INT) AS accuracy, avg(abs(s.actual_return)) AS avg_abs_return
FROM signal_history s
LEFT JOIN (SELECT DISTINCT event_date, event_type FROM event_calendar) e ON e.event_date = s.signal_date
WHERE s.was_correct IS NOT NULL AND s.actual_return IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 5
