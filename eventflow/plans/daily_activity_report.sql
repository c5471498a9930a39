-- Registrations, active players and games per UTC day.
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
SELECT CAST(event_time AS DATE) AS day,
       count(*) FILTER (event_type = 'PlayerRegistered') AS registrations,
       count(DISTINCT player_id) FILTER (event_type LIKE 'Player%') AS active_players,
       count(*) FILTER (event_type = 'PlayerIsLookingForAGame') AS game_requests,
       count(*) FILTER (event_type = 'GameStarted') AS games_started,
       count(*) FILTER (event_type = 'GameFinished') AS games_finished
FROM valid GROUP BY day
