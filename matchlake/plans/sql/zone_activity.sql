-- Team player events by pitch third.
WITH ev AS (SELECT DISTINCT player, player_id, match_id, team, team_id, "timestamp", minute, "type", location, play_pattern, counter_press, foul_committed_card, foul_committed_offensive, foul_committed_penalty, foul_committed_type, foul_won_defensive, foul_won_penalty, pass_type, pass_goal_assist, pass_shot_assist, pass_outcome, pass_cross, position, possession, possession_team, interception_outcome, shot_outcome FROM match_events),
z AS (SELECT team, CASE WHEN location[1] >= 80 AND NOT isnan(location[1]) THEN 'Attack'
                        WHEN location[1] >= 40 AND NOT isnan(location[1]) THEN 'Midfield' ELSE 'Defense' END AS zone
      FROM ev WHERE player_id IS NOT NULL),
c AS (SELECT team, zone, count(*) AS events FROM z GROUP BY ALL)
SELECT team, zone, events, events / sum(events) OVER (PARTITION BY team) AS share FROM c
