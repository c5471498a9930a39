-- Every number with its double (null stays null).
SELECT seq, n, CAST(n * 2 AS BIGINT) AS doubled FROM number_feed
