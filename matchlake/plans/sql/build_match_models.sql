-- Rows written for match_dim and match_fact.
SELECT 'match_dim' AS table_name, (SELECT count(*) FROM (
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
    FROM matches) WHERE rn = 1), match_dim AS (
  SELECT CAST(match_id AS INTEGER) AS match_id,
         CASE WHEN regexp_full_match(match_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(match_date AS DATE) END AS match_date,
         CAST(match_week AS INTEGER) AS match_week,
         CASE WHEN regexp_full_match(kick_off, '[0-9]{2}:[0-5][0-9]:[0-5][0-9][.][0-9]{3}')
                   AND regexp_full_match(match_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_cast(match_date || ' ' || kick_off AS TIMESTAMP) END AS kick_off,
         competition_stage
  FROM latest) SELECT * FROM match_dim
)) AS rows
UNION ALL
SELECT 'match_fact' AS table_name, (SELECT count(*) FROM (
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
  LEFT JOIN referee_dim rd ON l.referee = rd.referee) SELECT * FROM match_fact
)) AS rows
