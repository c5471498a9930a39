-- All events, events per type, and the 2 seconds (from a whole second on) with most registrations, the earliest of equals.
WITH e AS (SELECT DISTINCT event_id, event_type, event_time FROM game_events),
starts AS (
    SELECT date_trunc('second', make_timestamp(epoch_us(event_time))) - to_seconds(back) AS window_start
    FROM e, (VALUES (0), (1)) AS v(back)
    WHERE event_type = 'PlayerRegistered' AND event_time IS NOT NULL
),
busiest AS (SELECT window_start, count(*) AS value FROM starts GROUP BY ALL ORDER BY value DESC, window_start LIMIT 1)
SELECT 'events' AS output, CAST(NULL AS VARCHAR) AS event_type, CAST(NULL AS TIMESTAMP) AS window_start, count(*) AS value FROM e
UNION ALL SELECT 'events_by_type', event_type, NULL, count(*) FROM e GROUP BY event_type
UNION ALL SELECT 'busiest_registrations', NULL, window_start, value FROM busiest
