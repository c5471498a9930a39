-- Per-user sessions over product views with a 30-minute gap.
WITH v AS (
    SELECT view_id, user_id, epoch_us(event_time) AS t, upper(trim(product_id)) AS product
    FROM product_views WHERE user_id IS NOT NULL
),
m AS (
    SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY user_id ORDER BY t, view_id) <= 1800000000 THEN 0 ELSE 1 END AS starts
    FROM v
),
n AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY t, view_id ROWS UNBOUNDED PRECEDING) AS sid FROM m)
SELECT user_id, make_timestamp(min(t)) AS session_start, make_timestamp(max(t) + 1800000000) AS session_end,
       CAST(count(*) AS BIGINT) AS views, CAST(count(DISTINCT product) AS BIGINT) AS products
FROM n GROUP BY user_id, sid
