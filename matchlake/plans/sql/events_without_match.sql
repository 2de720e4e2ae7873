-- Event rows whose match is missing from the match feed.
SELECT match_id, count(*) AS rows, count(DISTINCT team) AS teams, min(ingested_at) AS first_ingested_at
FROM match_events e WHERE NOT EXISTS (SELECT 1 FROM matches m WHERE m.match_id = e.match_id) GROUP BY match_id
