WITH busiest AS (
  SELECT competition_id, season_id FROM matches GROUP BY ALL
  ORDER BY count(DISTINCT match_id) DESC, competition_id, season_id LIMIT 1
), season AS (
  SELECT match_id, count(*) AS match_rows FROM matches JOIN busiest USING (competition_id, season_id) GROUP BY match_id
)
SELECT match_id, match_rows, (SELECT count(*) FROM match_events e WHERE e.match_id = s.match_id) AS event_rows
FROM season s
