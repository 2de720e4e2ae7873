-- Event rows that arrived more than seven days after their match's first delivery.
WITH f AS (SELECT match_id, min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at FROM match_events GROUP BY match_id),
e AS (SELECT m.*, f.first_ingested_at, m.ingested_at > f.first_ingested_at + INTERVAL 7 DAY AS late
      FROM match_events m JOIN f ON m.match_id IS NOT DISTINCT FROM f.match_id),
g AS (SELECT player, player_id, match_id, team, team_id, "timestamp", minute, "type", location, play_pattern, counter_press, foul_committed_card, foul_committed_offensive, foul_committed_penalty, foul_committed_type, foul_won_defensive, foul_won_penalty, pass_type, pass_goal_assist, pass_shot_assist, pass_outcome, pass_cross, position, possession, possession_team, interception_outcome, shot_outcome, count(*) FILTER (WHERE late) AS late_n, bool_or(NOT late) AS in_time FROM e GROUP BY ALL),
pm AS (SELECT match_id, sum(late_n) AS late_rows, sum(CASE WHEN in_time THEN late_n ELSE 0 END) AS late_duplicates FROM g GROUP BY match_id)
SELECT pm.match_id, f.first_ingested_at, f.last_ingested_at, CAST(late_rows AS BIGINT) AS late_rows, CAST(late_duplicates AS BIGINT) AS late_duplicates
FROM pm JOIN f ON pm.match_id IS NOT DISTINCT FROM f.match_id WHERE late_rows > 0
