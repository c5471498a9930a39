-- Numbers divisible by 2.
SELECT seq, n FROM number_feed WHERE n % 2 = 0
