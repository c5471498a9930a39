-- Events whose 3-second window ended at or before the 500 ms watermark of earlier events.
WITH ev AS (
    SELECT DISTINCT event_id, seq, event_time, epoch_us(event_time) AS t
    FROM game_events WHERE event_time IS NOT NULL
),
w AS (
    SELECT *, max(t) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mb
    FROM ev
)
SELECT event_id, seq, make_timestamp(t) AS event_time,
       make_timestamp(mb - 500000) AS watermark,
       CAST((mb - t) // 1000 AS BIGINT) AS behind_ms
FROM w
WHERE mb IS NOT NULL AND t // 3000000 * 3000000 + 3000000 <= mb - 500000
