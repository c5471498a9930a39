-- First-match labels of every non-null number.
SELECT seq, n AS number,
       CASE WHEN n % 15 = 0 THEN 'fizzbuzz' WHEN n % 3 = 0 THEN 'fizz'
            WHEN n % 5 = 0 THEN 'buzz' ELSE CAST(n AS VARCHAR) END AS result
FROM number_feed WHERE n IS NOT NULL
