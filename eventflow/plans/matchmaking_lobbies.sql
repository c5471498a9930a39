-- Players who look for a game in the same ten minutes, in order of their first request, cut into full games.
WITH requests AS (
    SELECT DISTINCT event_id, seq, event_time, game_type, player_id,
           time_bucket(INTERVAL 10 MINUTE, make_timestamp(epoch_us(event_time)), TIMESTAMP '1970-01-01') AS window_start
    FROM game_events
    WHERE event_type = 'PlayerIsLookingForAGame' AND event_time IS NOT NULL AND player_id IS NOT NULL
      AND game_type IN ('OneVsOne', 'TwoVsTwo', 'ThreeVsThree', 'FourVsFour')
),
firsts AS (
    SELECT * FROM requests
    QUALIFY row_number() OVER (PARTITION BY game_type, window_start, player_id ORDER BY event_time, seq, event_id) = 1
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY game_type, window_start ORDER BY event_time, seq, event_id) - 1 AS place,
           CASE game_type WHEN 'OneVsOne' THEN 2 WHEN 'TwoVsTwo' THEN 4 WHEN 'ThreeVsThree' THEN 6 ELSE 8 END AS size
    FROM firsts
)
SELECT game_type, window_start, window_start + INTERVAL 10 MINUTE AS window_end, CAST(place // size + 1 AS INTEGER) AS lobby,
       list(player_id ORDER BY place) AS player_ids
FROM placed
GROUP BY game_type, window_start, place // size, size
HAVING count(*) = size
