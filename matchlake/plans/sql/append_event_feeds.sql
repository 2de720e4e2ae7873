SELECT nullif(player, 'NA') AS player, player_id, match_id, nullif(team, 'NA') AS team, team_id,
       nullif("timestamp", 'NA') AS "timestamp", minute, nullif(type, 'NA') AS type, location,
       nullif(play_pattern, 'NA') AS play_pattern, counter_press, nullif(foul_committed_card, 'NA') AS foul_committed_card,
       foul_committed_offensive, foul_committed_penalty, nullif(foul_committed_type, 'NA') AS foul_committed_type,
       foul_won_defensive, foul_won_penalty, nullif(pass_type, 'NA') AS pass_type, pass_goal_assist, pass_shot_assist,
       nullif(pass_outcome, 'NA') AS pass_outcome, pass_cross, nullif(position, 'NA') AS position, possession,
       nullif(possession_team, 'NA') AS possession_team, nullif(interception_outcome, 'NA') AS interception_outcome,
       nullif(shot_outcome, 'NA') AS shot_outcome, source, ingested_at
FROM match_events
UNION ALL BY NAME
SELECT * FROM detailed_events
