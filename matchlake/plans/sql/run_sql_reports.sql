SELECT 'stadium' AS report, count(*) AS rows FROM (SELECT DISTINCT stadium FROM matches)
UNION ALL SELECT 'referee', count(*) FROM (SELECT DISTINCT referee FROM matches)
UNION ALL SELECT 'manager', count(*) FROM (SELECT DISTINCT home_managers FROM matches)
UNION ALL SELECT 'player', count(*) FROM (SELECT DISTINCT player_id, player FROM match_events)
