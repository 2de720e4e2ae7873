-- Rows written for player_aggregated_fact.
SELECT 'player_aggregated_fact' AS table_name, (SELECT count(*) FROM (
WITH members AS (SELECT DISTINCT home_team AS team FROM matches),
stated AS (SELECT DISTINCT team, team_id FROM match_events WHERE team IS NOT NULL AND team_id IS NOT NULL),
known AS (SELECT CAST(s.team_id AS INTEGER) AS team_id, m.team FROM members m JOIN stated s ON m.team = s.team),
unknown AS (SELECT team FROM members m WHERE NOT EXISTS (SELECT 1 FROM stated s WHERE s.team = m.team)),
team_dim AS (
  SELECT team_id, team FROM known
  UNION ALL
  SELECT CAST((SELECT coalesce(max(team_id), 0) FROM known) + row_number() OVER (ORDER BY team NULLS LAST) AS INTEGER), team
  FROM unknown), cand AS (
  SELECT md5(concat_ws('_', coalesce(CAST(CAST(e.player_id AS BIGINT) AS VARCHAR), 'None'),
                             coalesce(CAST(e.match_id AS VARCHAR), 'None'),
                             coalesce(CAST(t.team_id AS VARCHAR), 'None'),
                             coalesce(nullif(e."type", 'NA'), 'None'),
                             coalesce(nullif(e."timestamp", 'NA'), 'None'))) AS event_id,
         CAST(e.player_id AS INTEGER) AS player_id, CAST(e.match_id AS INTEGER) AS match_id, t.team_id,
         nullif(e."type", 'NA') AS event_type,
         CASE WHEN regexp_full_match(nullif(e."timestamp", 'NA'), '[0-9]{2}:[0-5][0-9]:[0-5][0-9][.][0-9]{3}')
              THEN try_cast('1970-01-01 ' || e."timestamp" AS TIMESTAMP) END AS event_timestamp,
         e.minute AS event_minute, CAST(e.location AS VARCHAR) AS event_location,
         nullif(e.play_pattern, 'NA') AS play_pattern, nullif(e.position, 'NA') AS position,
         nullif(e.pass_outcome, 'NA') AS pass_outcome, e.pass_cross, e.pass_goal_assist, e.pass_shot_assist,
         nullif(e.foul_committed_type, 'NA') AS foul_committed_type, nullif(e.foul_committed_card, 'NA') AS foul_committed_card,
         e.foul_committed_offensive, e.foul_won_defensive, e.foul_committed_penalty, e.foul_won_penalty,
         nullif(e.shot_outcome, 'NA') AS shot_outcome, nullif(e.interception_outcome, 'NA') AS interception_outcome,
         e.possession, pt.team_id AS possession_team_id,
         CASE WHEN e.location[1] >= 80 AND NOT isnan(e.location[1]) THEN 'Attack'
              WHEN e.location[1] >= 40 AND NOT isnan(e.location[1]) THEN 'Midfield'
              ELSE 'Defense' END AS zone
  FROM match_events e
  LEFT JOIN team_dim t ON nullif(e.team, 'NA') = t.team
  LEFT JOIN team_dim pt ON nullif(e.possession_team, 'NA') = pt.team
  WHERE e.player_id IS NOT NULL),
event_fact AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY
      player_id NULLS LAST, match_id NULLS LAST, team_id NULLS LAST, event_type NULLS LAST,
      event_timestamp NULLS LAST, event_minute NULLS LAST, event_location NULLS LAST, play_pattern NULLS LAST,
      position NULLS LAST, pass_outcome NULLS LAST, pass_cross NULLS LAST, pass_goal_assist NULLS LAST,
      pass_shot_assist NULLS LAST, foul_committed_type NULLS LAST, foul_committed_card NULLS LAST,
      foul_committed_offensive NULLS LAST, foul_won_defensive NULLS LAST, foul_committed_penalty NULLS LAST,
      foul_won_penalty NULLS LAST, shot_outcome NULLS LAST, interception_outcome NULLS LAST,
      possession NULLS LAST, possession_team_id NULLS LAST, zone NULLS LAST) AS rn
    FROM cand) WHERE rn = 1), player_dim AS (SELECT DISTINCT CAST(player_id AS INTEGER) AS player_id, player FROM match_events WHERE player_id IS NOT NULL), counts AS (SELECT player_id, count(*) FILTER (WHERE event_type = 'Pass') AS total_passes,
    count(*) FILTER (WHERE event_type = 'Dribble') AS total_dribble,
    count(*) FILTER (WHERE event_type = 'Shot') AS total_shots,
    count(*) FILTER (WHERE event_type = 'Block') AS total_blocks,
    count(*) FILTER (WHERE event_type = 'Interception') AS total_interceptions,
    count(*) FILTER (WHERE pass_outcome = 'Out') AS total_out_passes,
    count(*) FILTER (WHERE pass_outcome = 'Incomplete') AS total_incomplete_passes,
    count(*) FILTER (WHERE pass_outcome = 'Pass Offside') AS total_offside_passes,
    count(*) FILTER (WHERE pass_goal_assist) AS total_pass_goal_assist,
    count(*) FILTER (WHERE foul_committed_type IS NOT NULL) AS total_fouls,
    count(*) FILTER (WHERE foul_committed_card IN ('Yellow Card', 'Second Yellow')) AS total_yellow_cards,
    count(*) FILTER (WHERE foul_committed_card = 'Red Card') AS total_red_cards,
    count(*) FILTER (WHERE shot_outcome = 'Goal') AS total_goals,
    count(*) FILTER (WHERE shot_outcome IN ('Off T', 'Saved', 'Blocked', 'Saved Off Target', 'Saved to Post', 'Wayward', 'Post')) AS total_outside_shots,
    count(*) FILTER (WHERE interception_outcome IN ('Won', 'Success In Play', 'Success Out')) AS total_succcessfully_interceptions,
    count(*) FILTER (WHERE interception_outcome IN ('Lost Out', 'Lost In Play')) AS total_wrong_interceptions FROM event_fact GROUP BY player_id),
player_aggregated_fact AS (SELECT d.player_id, d.player, c.* EXCLUDE (player_id) FROM player_dim d JOIN counts c ON d.player_id = c.player_id) SELECT * FROM player_aggregated_fact
)) AS rows
