-- Event rows without a player per match and type.
SELECT match_id, "type", count(*) AS rows FROM match_events WHERE player_id IS NULL GROUP BY ALL
