-- Each non-null number as slot 0 (itself) and slot 1 (its successor).
SELECT seq, CAST(0 AS INTEGER) AS slot, n AS value FROM number_feed WHERE n IS NOT NULL
UNION ALL
SELECT seq, CAST(1 AS INTEGER) AS slot, n + 1 AS value FROM number_feed WHERE n IS NOT NULL
