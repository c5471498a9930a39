-- Registration funnel per hour: online within 10 minutes, then looking for a game.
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
    SELECT player_id, event_type, epoch_us(event_time) AS t FROM valid
    WHERE event_type IN ('PlayerRegistered', 'PlayerOnline', 'PlayerIsLookingForAGame', 'PlayerOffline')
),
r AS (SELECT DISTINCT player_id, t FROM p WHERE event_type = 'PlayerRegistered'),
o AS (
    SELECT r.player_id, r.t,
           (SELECT min(x.t) FROM p x WHERE x.player_id = r.player_id AND x.event_type = 'PlayerOnline' AND x.t >= r.t) AS t1
    FROM r
),
l AS (
    SELECT o.*,
           (SELECT min(y.t) FROM p y WHERE y.player_id = o.player_id AND y.event_type = 'PlayerIsLookingForAGame' AND y.t >= o.t1) AS t2
    FROM o
)
SELECT make_timestamp(t // 3600000000 * 3600000000) AS hour_start,
       CAST(count(*) AS BIGINT) AS registrations,
       CAST(count(*) FILTER (WHERE t1 <= t + 600000000) AS BIGINT) AS went_online,
       CAST(count(*) FILTER (WHERE t1 <= t + 600000000 AND t2 <= t + 600000000) AS BIGINT) AS looked_for_game
FROM l GROUP BY 1
