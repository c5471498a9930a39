WITH adds AS (
    SELECT user_id, event_time,
        upper(trim(CASE WHEN source_id IS NOT NULL AND starts_with(sku, source_id || '_')
            THEN substr(sku, length(source_id) + 2) ELSE sku END, ' ')) AS product_id
    FROM (SELECT event_type, user_id, sku, source_id, event_time FROM cart_events
          UNION ALL SELECT event_type, user_id, sku, source_id, event_time FROM page_cart_events)
    WHERE event_type = 'AddToShoppingCartEvent'
), views AS (
    SELECT upper(trim(product_id, ' ')) AS product_id, user_id, event_time, CAST(event_time AS DATE) AS day FROM product_views
)
SELECT product_id, day, count(*) AS views, count(*) FILTER (hit) AS converted, count(*) FILTER (hit) / count(*) AS conversion_rate
FROM (
    SELECT v.*, EXISTS (SELECT 1 FROM adds a WHERE a.user_id = v.user_id AND a.product_id = v.product_id
        AND a.event_time BETWEEN v.event_time AND v.event_time + INTERVAL 1 HOUR) AS hit
    FROM views v
) GROUP BY product_id, day
