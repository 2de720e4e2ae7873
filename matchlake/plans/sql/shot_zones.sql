-- Shots and goals per team and distance band.
WITH ev AS (SELECT DISTINCT player, player_id, match_id, team, team_id, "timestamp", minute, "type", location, play_pattern, counter_press, foul_committed_card, foul_committed_offensive, foul_committed_penalty, foul_committed_type, foul_won_defensive, foul_won_penalty, pass_type, pass_goal_assist, pass_shot_assist, pass_outcome, pass_cross, position, possession, possession_team, interception_outcome, shot_outcome FROM match_events),
s AS (SELECT team, CASE WHEN len(location) >= 2 THEN
         CAST(floor(sqrt((location[1] - 120) ^ 2 + (location[2] - 40) ^ 2) / 6) * 6 AS INTEGER) END AS band,
         shot_outcome FROM ev WHERE "type" = 'Shot')
SELECT team, band, count(*) AS shots, count(*) FILTER (WHERE shot_outcome = 'Goal') AS goals,
       count(*) FILTER (WHERE shot_outcome = 'Goal') / count(*) AS conversion
FROM s GROUP BY ALL
