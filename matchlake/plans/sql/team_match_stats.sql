-- Per match and team event statistics.
WITH ev AS (
  SELECT DISTINCT player, player_id, match_id, team, team_id, "timestamp", minute, "type", location, play_pattern,
         counter_press, nullif(foul_committed_card, 'NA') AS foul_committed_card, foul_committed_offensive,
         foul_committed_penalty, nullif(foul_committed_type, 'NA') AS foul_committed_type, foul_won_defensive,
         foul_won_penalty, nullif(pass_type, 'NA') AS pass_type, pass_goal_assist, pass_shot_assist,
         nullif(pass_outcome, 'NA') AS pass_outcome, pass_cross, nullif(position, 'NA') AS position, possession,
         possession_team, nullif(interception_outcome, 'NA') AS interception_outcome,
         nullif(shot_outcome, 'NA') AS shot_outcome
  FROM match_events),
poss AS (SELECT match_id, possession_team AS team, count(DISTINCT possession) AS possessions FROM ev GROUP BY ALL),
s AS (SELECT match_id, team, count(*) AS events, count(*) FILTER (WHERE "type" = 'Pass') AS passes,
             count(*) FILTER (WHERE "type" = 'Pass' AND pass_outcome IS NULL) AS completed_passes,
             count(*) FILTER (WHERE "type" = 'Shot') AS shots, count(*) FILTER (WHERE shot_outcome = 'Goal') AS goals,
             count(*) FILTER (WHERE "type" = 'Foul Committed') AS fouls,
             count(*) FILTER (WHERE foul_committed_card IN ('Yellow Card', 'Second Yellow')) AS yellow_cards,
             count(*) FILTER (WHERE foul_committed_card = 'Red Card') AS red_cards
      FROM ev GROUP BY ALL)
SELECT s.*, coalesce(p.possessions, 0) AS possessions FROM s LEFT JOIN poss p ON s.match_id = p.match_id AND s.team IS NOT DISTINCT FROM p.team
