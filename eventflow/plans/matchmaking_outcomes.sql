-- What came of every request for a game: the player's next event decides.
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
), e AS (
    SELECT event_id, seq, event_time, event_type, player_id, CAST(NULL AS VARCHAR) AS game_id, game_type FROM valid
    WHERE event_type IN ('PlayerIsLookingForAGame', 'PlayerOffline')
    UNION ALL
    SELECT event_id, seq, event_time, event_type, unnest(list_distinct(player_ids)), game_id, game_type FROM valid
    WHERE event_type = 'GameStarted'
), n AS (
    SELECT *, lead(event_type) OVER w AS next_type, lead(game_id) OVER w AS next_game, lead(event_time) OVER w AS ended_at
    FROM e WINDOW w AS (PARTITION BY player_id ORDER BY event_time, seq, event_id)
)
SELECT event_id, player_id, game_type, event_time AS requested_at,
       CASE next_type WHEN 'GameStarted' THEN 'started' WHEN 'PlayerIsLookingForAGame' THEN 'asked_again'
            WHEN 'PlayerOffline' THEN 'left' ELSE 'waiting' END AS outcome,
       next_game AS game_id, ended_at, (epoch_us(ended_at) - epoch_us(event_time)) // 1000 AS wait_ms
FROM n WHERE event_type = 'PlayerIsLookingForAGame'
