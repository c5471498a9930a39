-- Numbers divisible by 15, as read back from the text sink.
SELECT n AS number FROM number_feed WHERE n % 15 = 0
