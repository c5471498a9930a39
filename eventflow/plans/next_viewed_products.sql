-- The five products most often viewed right after each product.
WITH v AS (
    SELECT user_id, view_id, event_time, upper(trim(product_id, ' ')) AS product_id FROM product_views WHERE user_id IS NOT NULL
), n AS (
    SELECT product_id, event_time, lead(product_id) OVER w AS next_product_id, lead(event_time) OVER w AS next_time
    FROM v WINDOW w AS (PARTITION BY user_id ORDER BY event_time, view_id)
), m AS (
    SELECT product_id, next_product_id, count(*) AS moves FROM n
    WHERE next_time - event_time <= INTERVAL 30 MINUTE AND product_id <> next_product_id GROUP BY ALL
)
SELECT product_id, CAST(row_number() OVER (PARTITION BY product_id ORDER BY moves DESC, next_product_id) AS INTEGER) AS rank,
       next_product_id, moves
FROM m QUALIFY rank <= 5
