-- One row per possession sequence.
WITH ev AS (SELECT DISTINCT player, player_id, match_id, team, team_id, "timestamp", minute, "type", location, play_pattern, counter_press, foul_committed_card, foul_committed_offensive, foul_committed_penalty, foul_committed_type, foul_won_defensive, foul_won_penalty, pass_type, pass_goal_assist, pass_shot_assist, pass_outcome, pass_cross, position, possession, possession_team, interception_outcome, shot_outcome FROM match_events),
tc AS (SELECT match_id, possession, possession_team, count(*) AS n FROM ev GROUP BY ALL),
tm AS (SELECT *, row_number() OVER (PARTITION BY match_id, possession ORDER BY n DESC, possession_team) AS rn FROM tc),
pc AS (SELECT match_id, possession, play_pattern, count(*) AS n FROM ev GROUP BY ALL),
pp AS (SELECT *, row_number() OVER (PARTITION BY match_id, possession ORDER BY n DESC, play_pattern) AS rn FROM pc),
b AS (SELECT match_id, possession, count(*) AS events, count(*) FILTER (WHERE "type" = 'Pass') AS passes,
             min(minute) AS start_minute, max(minute) AS end_minute, bool_or("type" = 'Shot') AS has_shot
      FROM ev GROUP BY ALL)
SELECT b.match_id, b.possession, tm.possession_team, pp.play_pattern, b.events, b.passes, b.start_minute, b.end_minute, b.has_shot
FROM b JOIN tm ON b.match_id = tm.match_id AND b.possession IS NOT DISTINCT FROM tm.possession AND tm.rn = 1
JOIN pp ON b.match_id = pp.match_id AND b.possession IS NOT DISTINCT FROM pp.possession AND pp.rn = 1
