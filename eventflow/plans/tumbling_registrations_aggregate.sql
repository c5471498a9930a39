-- Registration counts of the 3-second windows, without the bounds.
WITH ev AS (
    SELECT DISTINCT event_id, epoch_us(event_time) AS t, event_type
    FROM game_events WHERE event_time IS NOT NULL
)
SELECT CAST(count(*) FILTER (WHERE event_type = 'PlayerRegistered') AS BIGINT) AS registrations
FROM ev
GROUP BY t // 3000000
