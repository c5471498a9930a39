-- Each number n as the values 1 .. n - 1.
SELECT seq, n, CAST(v AS BIGINT) AS value
FROM number_feed, range(1, n) AS r(v)
WHERE n >= 2
