-- Rows of the stored reporting table and of the reporting view.
SELECT 'event_fact_reporting' AS table_name, 'table' AS kind, (SELECT count(*) FROM (
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY match_id
      ORDER BY last_updated DESC NULLS LAST, match_date NULLS LAST, kick_off NULLS LAST,
               competition NULLS LAST, season NULLS LAST, home_team NULLS LAST, away_team NULLS LAST,
               home_score NULLS LAST, away_score NULLS LAST, match_week NULLS LAST,
               competition_stage NULLS LAST, stadium NULLS LAST, referee NULLS LAST,
               home_managers NULLS LAST, away_managers NULLS LAST, competition_id NULLS LAST,
               season_id NULLS LAST, source NULLS LAST) AS rn
    FROM matches) WHERE rn = 1), members AS (SELECT DISTINCT home_team AS team FROM matches),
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
    FROM cand) WHERE rn = 1), player_dim AS (SELECT DISTINCT CAST(player_id AS INTEGER) AS player_id, player FROM match_events WHERE player_id IS NOT NULL), match_dim AS (
  SELECT CAST(match_id AS INTEGER) AS match_id,
         CASE WHEN regexp_full_match(match_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(match_date AS DATE) END AS match_date,
         CAST(match_week AS INTEGER) AS match_week,
         CASE WHEN regexp_full_match(kick_off, '[0-9]{2}:[0-5][0-9]:[0-5][0-9][.][0-9]{3}')
                   AND regexp_full_match(match_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_cast(match_date || ' ' || kick_off AS TIMESTAMP) END AS kick_off,
         competition_stage
  FROM latest)
SELECT e.event_id, p.player, m.match_date, m.match_week, m.kick_off, m.competition_stage, t.team,
       e.* EXCLUDE (event_id, player_id, match_id, team_id)
FROM event_fact e LEFT JOIN match_dim m ON e.match_id = m.match_id
LEFT JOIN player_dim p ON e.player_id = p.player_id LEFT JOIN team_dim t ON e.team_id = t.team_id
)) AS rows
UNION ALL
SELECT 'match_fact_reporting' AS table_name, 'view' AS kind, (SELECT count(*) FROM (
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY match_id
      ORDER BY last_updated DESC NULLS LAST, match_date NULLS LAST, kick_off NULLS LAST,
               competition NULLS LAST, season NULLS LAST, home_team NULLS LAST, away_team NULLS LAST,
               home_score NULLS LAST, away_score NULLS LAST, match_week NULLS LAST,
               competition_stage NULLS LAST, stadium NULLS LAST, referee NULLS LAST,
               home_managers NULLS LAST, away_managers NULLS LAST, competition_id NULLS LAST,
               season_id NULLS LAST, source NULLS LAST) AS rn
    FROM matches) WHERE rn = 1), members AS (SELECT DISTINCT home_team AS team FROM matches),
stated AS (SELECT DISTINCT team, team_id FROM match_events WHERE team IS NOT NULL AND team_id IS NOT NULL),
known AS (SELECT CAST(s.team_id AS INTEGER) AS team_id, m.team FROM members m JOIN stated s ON m.team = s.team),
unknown AS (SELECT team FROM members m WHERE NOT EXISTS (SELECT 1 FROM stated s WHERE s.team = m.team)),
team_dim AS (
  SELECT team_id, team FROM known
  UNION ALL
  SELECT CAST((SELECT coalesce(max(team_id), 0) FROM known) + row_number() OVER (ORDER BY team NULLS LAST) AS INTEGER), team
  FROM unknown),
stadium_members AS (SELECT DISTINCT stadium AS stadium FROM matches),
stadium_dim AS (SELECT CAST(row_number() OVER (ORDER BY stadium NULLS LAST) - 1 AS BIGINT) AS stadium_id, stadium FROM stadium_members),
referee_members AS (SELECT DISTINCT referee AS referee FROM matches),
referee_dim AS (SELECT CAST(row_number() OVER (ORDER BY referee NULLS LAST) - 1 AS BIGINT) AS referee_id, referee FROM referee_members),
manager_members AS (SELECT DISTINCT home_managers AS manager FROM matches),
manager_dim AS (SELECT CAST(row_number() OVER (ORDER BY manager NULLS LAST) - 1 AS BIGINT) AS manager_id, manager FROM manager_members), match_fact AS (
  SELECT CAST(l.match_id AS INTEGER) AS match_id, ht.team_id AS home_team_id, awt.team_id AS away_team_id,
         CAST(hm.manager_id AS INTEGER) AS home_manager_id, CAST(am.manager_id AS INTEGER) AS away_manager_id,
         CAST(sd.stadium_id AS INTEGER) AS stadium_id, CAST(rd.referee_id AS INTEGER) AS referee_id,
         CAST(l.home_score AS INTEGER) AS home_score, CAST(l.away_score AS INTEGER) AS away_score,
         CAST(l.home_score + l.away_score AS INTEGER) AS goals_scored,
         CASE WHEN l.competition_stage = 'Group Stage' THEN 'No_Penalties_Allowed'
              WHEN l.home_score + l.away_score = 0 THEN 'Penalties_Finished'
              ELSE 'No_Penalties_Finished' END AS penalties_finished
  FROM latest l
  LEFT JOIN team_dim ht ON l.home_team = ht.team
  LEFT JOIN team_dim awt ON l.away_team = awt.team
  LEFT JOIN manager_dim hm ON l.home_managers = hm.manager
  LEFT JOIN manager_dim am ON l.away_managers = am.manager
  LEFT JOIN stadium_dim sd ON l.stadium = sd.stadium
  LEFT JOIN referee_dim rd ON l.referee = rd.referee)
SELECT f.match_id, ht.team AS home_team, awt.team AS away_team, hm.manager AS home_manager, am.manager AS away_manager,
       sd.stadium, rd.referee, f.home_score, f.away_score, f.goals_scored, f.penalties_finished,
       CASE WHEN f.home_score > f.away_score THEN 'Win' WHEN f.home_score < f.away_score THEN 'Loss' ELSE 'Draw' END AS match_result
FROM match_fact f
LEFT JOIN team_dim ht ON f.home_team_id = ht.team_id
LEFT JOIN team_dim awt ON f.away_team_id = awt.team_id
LEFT JOIN manager_dim hm ON f.home_manager_id = hm.manager_id
LEFT JOIN manager_dim am ON f.away_manager_id = am.manager_id
LEFT JOIN stadium_dim sd ON f.stadium_id = sd.stadium_id
LEFT JOIN referee_dim rd ON f.referee_id = rd.referee_id
)) AS rows
