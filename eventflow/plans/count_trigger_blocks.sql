-- Registrations per complete block of 10 distinct events in seq order.
WITH ev AS (SELECT DISTINCT event_id, seq, event_type FROM game_events),
n AS (
    SELECT row_number() OVER (ORDER BY seq, event_id) AS rn,
           CASE WHEN event_type = 'PlayerRegistered' THEN 1 ELSE 0 END AS reg
    FROM ev
)
SELECT CAST((rn - 1) // 10 + 1 AS BIGINT) AS block, CAST(sum(reg) AS BIGINT) AS registrations
FROM n GROUP BY 1 HAVING count(*) = 10
