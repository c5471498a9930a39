-- Players of a registration day who were active on each later day.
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
), p AS (
    SELECT player_id, event_type, CAST(event_time AS DATE) AS day FROM valid
    WHERE event_type IN ('PlayerRegistered', 'PlayerOnline', 'PlayerIsLookingForAGame', 'PlayerOffline')
), r AS (SELECT player_id, min(day) AS registered_on FROM p WHERE event_type = 'PlayerRegistered' GROUP BY player_id),
c AS (SELECT registered_on, count(*) AS registered FROM r GROUP BY registered_on)
SELECT registered_on, CAST(day - registered_on AS INTEGER) AS days_after, any_value(registered) AS registered,
       count(DISTINCT player_id) AS active
FROM p JOIN r USING (player_id) JOIN c USING (registered_on)
WHERE day >= registered_on GROUP BY registered_on, days_after
