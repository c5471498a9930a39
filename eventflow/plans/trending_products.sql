-- Top three products per [s, s + 1 h) window, s on 15-minute marks.
WITH v AS (SELECT upper(trim(product_id)) AS product_id, epoch_us(event_time) AS t FROM product_views),
placed AS (
    SELECT (t // 900000000 - i) * 900000000 AS s, product_id FROM v, range(4) AS r(i)
),
c AS (SELECT s, product_id, CAST(count(*) AS BIGINT) AS views FROM placed GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY s ORDER BY views DESC, product_id) AS rank FROM c)
SELECT make_timestamp(s) AS window_start, make_timestamp(s + 3600000000) AS window_end,
       CAST(rank AS INTEGER) AS rank, product_id, views
FROM r WHERE rank <= 3
