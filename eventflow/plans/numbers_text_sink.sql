-- The values of the pair expansion, as read back from text lines.
SELECT n AS value FROM number_feed WHERE n IS NOT NULL
UNION ALL
SELECT n + 1 AS value FROM number_feed WHERE n IS NOT NULL
