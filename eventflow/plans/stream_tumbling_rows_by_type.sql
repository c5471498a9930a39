-- Events per type per 3-second window (nothing is late when the log arrives at once).
WITH ev AS (
    SELECT DISTINCT event_id, epoch_us(event_time) AS t, event_type
    FROM game_events WHERE event_time IS NOT NULL
)
SELECT event_type,
       make_timestamp(t // 3000000 * 3000000) AS window_start,
       make_timestamp(t // 3000000 * 3000000 + 3000000) AS window_end,
       CAST(count(*) AS BIGINT) AS events
FROM ev
GROUP BY 1, 2, 3
