-- Per-user cart sessions (30-minute gap) that end with a positive net quantity.
WITH d AS (
    SELECT event_id, user_id, epoch_us(event_time) AS t,
           CASE WHEN event_type = 'AddToShoppingCartEvent' THEN coalesce(quantity, 0)
                WHEN event_type = 'RemovedFromShoppingCartEvent' THEN -coalesce(quantity, 0)
                ELSE 0 END AS delta
    FROM cart_events
),
m AS (SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY user_id ORDER BY t, event_id) <= 1800000000 THEN 0 ELSE 1 END AS starts FROM d),
n AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY t, event_id ROWS UNBOUNDED PRECEDING) AS sid FROM m),
s AS (
    SELECT user_id, min(t) AS first_t, max(t) AS last_t, count(*) AS events, sum(delta) AS net
    FROM n GROUP BY user_id, sid
)
SELECT user_id, make_timestamp(first_t) AS session_start, make_timestamp(last_t + 1800000000) AS session_end,
       CAST(events AS BIGINT) AS events, CAST(net AS BIGINT) AS net_quantity
FROM s WHERE net > 0
