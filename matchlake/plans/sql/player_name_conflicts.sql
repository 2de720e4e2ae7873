-- Player ids with several spellings.
SELECT CAST(player_id AS BIGINT) AS player_id, list_sort(list_distinct(list(player))) AS names, count(*) AS rows
FROM match_events WHERE player_id IS NOT NULL AND player IS NOT NULL GROUP BY 1 HAVING count(DISTINCT player) >= 2
