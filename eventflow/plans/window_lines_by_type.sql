WITH e AS (
    SELECT DISTINCT event_id, event_type, time_bucket(INTERVAL 3 SECOND, event_time, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS s
    FROM game_events WHERE event_time IS NOT NULL
)
SELECT event_type, s AS window_start, s + INTERVAL 3 SECOND AS window_end,
    'Key: ' || coalesce(event_type, 'null') || ', Window [' || epoch_ms(s) || ' - ' || (epoch_ms(s) + 3000) || ']: '
    || count(*) FILTER (event_type = 'PlayerRegistered') || ' registrations' AS line
FROM e GROUP BY event_type, s
