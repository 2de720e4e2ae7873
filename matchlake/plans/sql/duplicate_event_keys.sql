-- Event keys held by several candidate rows.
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
grouped AS (SELECT event_id, event_minute, count(*) AS n FROM cand GROUP BY ALL),
dist AS (SELECT event_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM cand) GROUP BY event_id)
SELECT c.event_id, count(*) AS candidate_rows, any_value(d.distinct_rows) AS distinct_rows,
       min(c.event_minute) AS min_minute, max(c.event_minute) AS max_minute
FROM cand c JOIN dist d ON c.event_id = d.event_id GROUP BY c.event_id HAVING count(*) >= 2
