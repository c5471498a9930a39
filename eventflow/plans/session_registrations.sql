-- Unkeyed sessions: a new one starts after more than 1 s without events.
WITH ev AS (
    SELECT DISTINCT event_id, epoch_us(event_time) AS t, event_type
    FROM game_events WHERE event_time IS NOT NULL
),
marked AS (
    SELECT *, CASE WHEN t - lag(t) OVER (ORDER BY t, event_id) <= 1000000 THEN 0 ELSE 1 END AS starts
    FROM ev
),
numbered AS (
    SELECT *, sum(starts) OVER (ORDER BY t, event_id ROWS UNBOUNDED PRECEDING) AS sid FROM marked
)
SELECT make_timestamp(min(t)) AS session_start,
       make_timestamp(max(t) + 1000000) AS session_end,
       CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE event_type = 'PlayerRegistered') AS BIGINT) AS registrations
FROM numbered
GROUP BY sid
