-- Per-player sessions over player events with a 10-minute gap.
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
p AS (
    SELECT event_id, player_id, epoch_us(event_time) AS t FROM valid
    WHERE event_type IN ('PlayerRegistered', 'PlayerOnline', 'PlayerIsLookingForAGame', 'PlayerOffline')
),
m AS (SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY player_id ORDER BY t, event_id) <= 600000000 THEN 0 ELSE 1 END AS starts FROM p),
n AS (SELECT *, sum(starts) OVER (PARTITION BY player_id ORDER BY t, event_id ROWS UNBOUNDED PRECEDING) AS sid FROM m)
SELECT player_id, make_timestamp(min(t)) AS session_start, make_timestamp(max(t) + 600000000) AS session_end,
       CAST(count(*) AS BIGINT) AS events
FROM n GROUP BY player_id, sid
