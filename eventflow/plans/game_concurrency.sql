-- Games in progress per minute with a start or finish, over paired games.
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
s AS (SELECT game_id, min(epoch_us(event_time)) AS t FROM valid WHERE event_type = 'GameStarted' GROUP BY 1),
f AS (SELECT game_id, min(epoch_us(event_time)) AS t FROM valid WHERE event_type = 'GameFinished' GROUP BY 1),
steps AS (
    SELECT s.t AS t, 1 AS delta FROM s JOIN f USING (game_id)
    UNION ALL
    SELECT f.t AS t, -1 AS delta FROM s JOIN f USING (game_id)
),
instants AS (
    SELECT t, sum(delta) AS delta, count(*) FILTER (WHERE delta > 0) AS starts, count(*) FILTER (WHERE delta < 0) AS finishes
    FROM steps GROUP BY t
),
levels AS (SELECT *, sum(delta) OVER (ORDER BY t ROWS UNBOUNDED PRECEDING) AS level FROM instants),
m AS (
    SELECT t // 60000000 * 60000000 AS minute, sum(starts) AS starts, sum(finishes) AS finishes,
           arg_min(level - delta, t) AS at_start, max(level) AS peak
    FROM levels GROUP BY 1
)
SELECT make_timestamp(minute) AS minute_start, CAST(starts AS BIGINT) AS starts, CAST(finishes AS BIGINT) AS finishes,
       CAST(at_start AS BIGINT) AS in_progress_at_start, CAST(greatest(peak, at_start) AS BIGINT) AS peak_in_progress
FROM m
