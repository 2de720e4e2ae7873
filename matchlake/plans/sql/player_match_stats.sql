-- Per player and match statistics.
WITH ev AS (SELECT DISTINCT player, player_id, match_id, team, team_id, "timestamp", minute, "type", location, play_pattern, counter_press, foul_committed_card, foul_committed_offensive, foul_committed_penalty, foul_committed_type, foul_won_defensive, foul_won_penalty, pass_type, pass_goal_assist, pass_shot_assist, pass_outcome, pass_cross, position, possession, possession_team, interception_outcome, shot_outcome FROM match_events)
SELECT match_id, CAST(player_id AS BIGINT) AS player_id, min(player) AS player, count(*) AS events,
       count(*) FILTER (WHERE "type" = 'Pass') AS passes, count(*) FILTER (WHERE "type" = 'Shot') AS shots,
       count(*) FILTER (WHERE shot_outcome = 'Goal') AS goals, count(*) FILTER (WHERE pass_goal_assist) AS assists,
       min(minute) AS first_minute, max(minute) AS last_minute
FROM ev WHERE player_id IS NOT NULL GROUP BY 1, 2
