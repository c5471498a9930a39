-- Adds and added quantity per source per 3-second window.
WITH a AS (
    SELECT source_id, epoch_us(event_time) AS t, quantity
    FROM cart_events WHERE event_type = 'AddToShoppingCartEvent'
)
SELECT source_id,
       make_timestamp(t // 3000000 * 3000000) AS window_start,
       make_timestamp(t // 3000000 * 3000000 + 3000000) AS window_end,
       CAST(count(*) AS BIGINT) AS adds,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity
FROM a GROUP BY 1, 2, 3
