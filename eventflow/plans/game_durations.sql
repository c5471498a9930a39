-- Games with both a start and a finish, and their duration.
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
s AS (SELECT * FROM valid WHERE event_type = 'GameStarted'),
f AS (SELECT * FROM valid WHERE event_type = 'GameFinished')
SELECT s.game_id, s.game_type, s.map_id, s.region_id, make_timestamp(epoch_us(s.event_time)) AS started_at,
       make_timestamp(epoch_us(f.event_time)) AS finished_at,
       CAST(epoch_ms(f.event_time) - epoch_ms(s.event_time) AS BIGINT) AS duration_ms
FROM s JOIN f ON s.game_id = f.game_id
