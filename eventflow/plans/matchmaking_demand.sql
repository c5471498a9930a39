-- Requests and distinct players looking for a game per type and minute.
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
),
l AS (SELECT game_type, player_id, epoch_us(event_time) AS t FROM valid WHERE event_type = 'PlayerIsLookingForAGame')
SELECT game_type, make_timestamp(t // 60000000 * 60000000) AS window_start,
       make_timestamp(t // 60000000 * 60000000 + 60000000) AS window_end,
       CAST(count(*) AS BIGINT) AS requests, CAST(count(DISTINCT player_id) AS BIGINT) AS players
FROM l GROUP BY 1, 2, 3
