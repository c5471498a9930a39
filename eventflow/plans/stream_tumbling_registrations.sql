-- Registrations per epoch-aligned 3-second window over distinct timed events.
WITH ev AS (
    SELECT DISTINCT event_id, epoch_us(event_time) AS t, event_type
    FROM game_events WHERE event_time IS NOT NULL
)
SELECT make_timestamp(t // 3000000 * 3000000) AS window_start,
       make_timestamp(t // 3000000 * 3000000 + 3000000) AS window_end,
       CAST(count(*) FILTER (WHERE event_type = 'PlayerRegistered') AS BIGINT) AS registrations
FROM ev
GROUP BY 1, 2
