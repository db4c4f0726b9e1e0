-- Events of 2026-06-22 to 2026-06-29 in date and time-text order.
SELECT event_id,
       CAST(row_number() OVER (ORDER BY event_date, event_time ASC NULLS LAST, event_id) AS INTEGER) AS position,
       event_date, event_time, event_name, event_type, impact
FROM event_calendar WHERE event_date BETWEEN DATE '2026-06-22' AND DATE '2026-06-29'
