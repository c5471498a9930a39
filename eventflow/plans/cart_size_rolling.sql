-- Running net cart quantity per user in event_id order.
SELECT event_id, user_id,
       CAST(sum(CASE WHEN event_type = 'AddToShoppingCartEvent' THEN coalesce(quantity, 0)
                     WHEN event_type = 'RemovedFromShoppingCartEvent' THEN -coalesce(quantity, 0)
                     ELSE 0 END)
            OVER (PARTITION BY user_id ORDER BY event_id ROWS UNBOUNDED PRECEDING) AS BIGINT) AS running_quantity
FROM cart_events
