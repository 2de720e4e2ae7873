-- Team names with several ids and ids with several names.
WITH p AS (SELECT DISTINCT team, team_id FROM match_events WHERE team IS NOT NULL AND team_id IS NOT NULL)
SELECT 'name' AS kind, team AS name, list_sort(list(team_id)) AS ids, [team] AS names FROM p GROUP BY team HAVING count(*) >= 2
UNION ALL
SELECT 'id', NULL, [team_id], list_sort(list(team)) FROM p GROUP BY team_id HAVING count(*) >= 2
