-- Team dimension rows for ids [777].
WITH members AS (SELECT DISTINCT home_team AS team FROM matches),
stated AS (SELECT DISTINCT team, team_id FROM match_events WHERE team IS NOT NULL AND team_id IS NOT NULL),
known AS (SELECT CAST(s.team_id AS INTEGER) AS team_id, m.team FROM members m JOIN stated s ON m.team = s.team),
unknown AS (SELECT team FROM members m WHERE NOT EXISTS (SELECT 1 FROM stated s WHERE s.team = m.team)),
team_dim AS (
  SELECT team_id, team FROM known
  UNION ALL
  SELECT CAST((SELECT coalesce(max(team_id), 0) FROM known) + row_number() OVER (ORDER BY team NULLS LAST) AS INTEGER), team
  FROM unknown) SELECT * FROM team_dim WHERE team_id IN (777)
