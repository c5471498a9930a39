-- Games started and player slots per UTC day, region and game type.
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
)
SELECT CAST(make_timestamp(epoch_us(event_time) // 86400000000 * 86400000000) AS DATE) AS day,
       lower(trim(region_id)) AS region_id, game_type,
       CAST(count(*) AS BIGINT) AS games, CAST(sum(len(player_ids)) AS BIGINT) AS slots
FROM valid WHERE event_type = 'GameStarted'
GROUP BY 1, 2, 3
