-- Net quantity, events and last event time per user and sku.
WITH d AS (
    SELECT user_id, sku, event_time,
           CASE WHEN event_type = 'AddToShoppingCartEvent' THEN coalesce(quantity, 0)
                WHEN event_type = 'RemovedFromShoppingCartEvent' THEN -coalesce(quantity, 0)
                ELSE 0 END AS delta
    FROM cart_events
)
SELECT user_id, sku, CAST(sum(delta) AS BIGINT) AS net_quantity, CAST(count(*) AS BIGINT) AS events,
       make_timestamp(epoch_us(max(event_time))) AS last_event_time
FROM d GROUP BY 1, 2
