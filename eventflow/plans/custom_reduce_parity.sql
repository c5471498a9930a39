-- Running sum of n per parity in seq order.
SELECT seq, n % 2 = 0 AS is_even, n,
       CAST(sum(n) OVER (PARTITION BY n % 2 = 0 ORDER BY seq ROWS UNBOUNDED PRECEDING) AS BIGINT) AS running_sum
FROM number_feed WHERE n IS NOT NULL
