-- Milliseconds online per player and UTC day.
WITH valid AS (
    SELECT DISTINCT * FROM game_events
    WHERE event_type IN ('GameStarted', 'GameFinished', 'PlayerRegistered', 'PlayerOnline', 'PlayerIsLookingForAGame', 'PlayerOffline')
      AND event_time IS NOT NULL
      AND (event_type NOT IN ('PlayerRegistered', 'PlayerOnline', 'PlayerIsLookingForAGame', 'PlayerOffline') OR player_id IS NOT NULL)
      AND (event_type NOT IN ('PlayerRegistered', 'PlayerOnline', 'PlayerOffline') OR nickname IS NOT NULL)
      AND (event_type <> 'PlayerIsLookingForAGame' OR game_type IN ('OneVsOne', 'TwoVsTwo', 'ThreeVsThree', 'FourVsFour'))
      AND (event_type NOT IN ('GameStarted', 'GameFinished') OR game_id IS NOT NULL)
      AND (event_type <> 'GameStarted' OR (
            map_id IS NOT NULL AND region_id IS NOT NULL
            AND game_type IN ('OneVsOne', 'TwoVsTwo', 'ThreeVsThree', 'FourVsFour')
            AND player_ids IS NOT NULL AND len(player_ids) > 0 AND list_count(player_ids) = len(player_ids)))
), n AS (
    SELECT player_id, event_type, event_time AS a, lead(event_time) OVER (PARTITION BY player_id ORDER BY event_time, seq, event_id) AS b
    FROM valid WHERE event_type IN ('PlayerOnline', 'PlayerOffline')
), days AS (
    SELECT player_id, a, b, unnest(generate_series(date_trunc('day', a), b, INTERVAL 1 DAY)) AS day
    FROM n WHERE event_type = 'PlayerOnline' AND b IS NOT NULL
)
SELECT player_id, CAST(day AS DATE) AS day,
       sum(epoch_us(least(b, day + INTERVAL 1 DAY)) - epoch_us(greatest(a, day))) / 1000.0 AS online_ms
FROM days GROUP BY player_id, day HAVING online_ms > 0
