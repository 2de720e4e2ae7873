-- Distribution of event types.
WITH ev AS (SELECT DISTINCT player, player_id, match_id, team, team_id, "timestamp", minute, "type", location, play_pattern, counter_press, foul_committed_card, foul_committed_offensive, foul_committed_penalty, foul_committed_type, foul_won_defensive, foul_won_penalty, pass_type, pass_goal_assist, pass_shot_assist, pass_outcome, pass_cross, position, possession, possession_team, interception_outcome, shot_outcome FROM match_events),
c AS (SELECT "type", count(*) AS events, count(player_id) AS with_player, count(location) AS with_location FROM ev GROUP BY 1)
SELECT "type", events, with_player, with_location, events / sum(events) OVER () AS share FROM c
