-- Report lines of the 3-second registration windows, times in epoch milliseconds.
WITH ev AS (
    SELECT DISTINCT event_id, epoch_us(event_time) AS t, event_type
    FROM game_events WHERE event_time IS NOT NULL
),
w AS (
    SELECT t // 3000000 * 3000 AS start_ms,
           count(*) FILTER (WHERE event_type = 'PlayerRegistered') AS n
    FROM ev GROUP BY 1
)
SELECT 'Window [' || start_ms || ' - ' || (start_ms + 3000) || ']: ' || n || ' registrations' AS line
FROM w
