-- Invalid log rows with the first reason that applies.
WITH r AS (
    SELECT *,
        CASE
            WHEN event_type IS NULL THEN 'missing event_type'
            WHEN event_type NOT IN ('GameStarted', 'GameFinished', 'PlayerRegistered', 'PlayerOnline', 'PlayerIsLookingForAGame', 'PlayerOffline') THEN 'unknown event_type'
            WHEN event_time IS NULL THEN 'missing event_time'
            WHEN event_type IN ('PlayerRegistered', 'PlayerOnline', 'PlayerIsLookingForAGame', 'PlayerOffline') AND player_id IS NULL THEN 'missing player_id'
            WHEN event_type IN ('PlayerRegistered', 'PlayerOnline', 'PlayerOffline') AND nickname IS NULL THEN 'missing nickname'
            WHEN event_type = 'PlayerIsLookingForAGame' AND NOT coalesce(game_type IN ('OneVsOne', 'TwoVsTwo', 'ThreeVsThree', 'FourVsFour'), false) THEN 'bad game_type'
            WHEN event_type IN ('GameStarted', 'GameFinished') AND game_id IS NULL THEN 'missing game_id'
            WHEN event_type = 'GameStarted' AND map_id IS NULL THEN 'missing map_id'
            WHEN event_type = 'GameStarted' AND region_id IS NULL THEN 'missing region_id'
            WHEN event_type = 'GameStarted' AND NOT coalesce(game_type IN ('OneVsOne', 'TwoVsTwo', 'ThreeVsThree', 'FourVsFour'), false) THEN 'bad game_type'
            WHEN event_type = 'GameStarted' AND NOT coalesce(len(player_ids) > 0 AND list_count(player_ids) = len(player_ids), false) THEN 'bad player_ids'
        END AS reason
    FROM game_events
)
SELECT * FROM r WHERE reason IS NOT NULL
