-- Cumulative registrations after every 10th distinct event in seq order.
WITH ev AS (SELECT DISTINCT event_id, seq, event_type FROM game_events),
n AS (
    SELECT row_number() OVER (ORDER BY seq, event_id) AS events_seen,
           sum(CASE WHEN event_type = 'PlayerRegistered' THEN 1 ELSE 0 END)
               OVER (ORDER BY seq, event_id ROWS UNBOUNDED PRECEDING) AS registrations
    FROM ev
)
SELECT CAST(events_seen AS BIGINT) AS events_seen, CAST(registrations AS BIGINT) AS registrations
FROM n WHERE events_seen % 10 = 0
