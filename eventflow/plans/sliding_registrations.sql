-- Registrations in [s, s + 3 s) for whole seconds s; each event lands in three windows.
WITH ev AS (
    SELECT DISTINCT event_id, epoch_us(event_time) AS t, event_type
    FROM game_events WHERE event_time IS NOT NULL
),
placed AS (
    SELECT (t // 1000000 - i) * 1000000 AS s, event_type
    FROM ev, range(3) AS r(i)
)
SELECT make_timestamp(s) AS window_start,
       make_timestamp(s + 3000000) AS window_end,
       CAST(count(*) FILTER (WHERE event_type = 'PlayerRegistered') AS BIGINT) AS registrations
FROM placed
GROUP BY s
