-- Passing volume and completion per player.
WITH ev AS (SELECT DISTINCT player, player_id, match_id, team, team_id, "timestamp", minute, "type", location, play_pattern, counter_press, foul_committed_card, foul_committed_offensive, foul_committed_penalty, foul_committed_type, foul_won_defensive, foul_won_penalty, pass_type, pass_goal_assist, pass_shot_assist, pass_outcome, pass_cross, position, possession, possession_team, interception_outcome, shot_outcome FROM match_events)
SELECT CAST(player_id AS BIGINT) AS player_id, min(player) AS player, count(*) AS passes,
       count(*) FILTER (WHERE pass_outcome IS NULL) AS completed,
       count(*) FILTER (WHERE pass_outcome IS NULL) / count(*) AS completion_rate,
       count(*) FILTER (WHERE pass_cross) AS crosses, count(*) FILTER (WHERE pass_goal_assist) AS goal_assists
FROM ev WHERE "type" = 'Pass' AND player_id IS NOT NULL GROUP BY 1
