-- The [s, s + 2 s) window with most registrations, earliest start on ties.
WITH ev AS (
    SELECT DISTINCT event_id, epoch_us(event_time) AS t
    FROM game_events WHERE event_time IS NOT NULL AND event_type = 'PlayerRegistered'
),
placed AS (
    SELECT (t // 1000000 - i) * 1000000 AS s FROM ev, range(2) AS r(i)
)
SELECT make_timestamp(s) AS window_start,
       make_timestamp(s + 2000000) AS window_end,
       CAST(count(*) AS BIGINT) AS registrations
FROM placed
GROUP BY s
ORDER BY registrations DESC, s
LIMIT 1
