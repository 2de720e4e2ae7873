-- Failing rows and matches per validation rule of the event feed.
WITH e AS (
  SELECT m.*, EXISTS (SELECT 1 FROM matches k WHERE k.match_id = m.match_id) AS known,
         EXISTS (SELECT 1 FROM matches k WHERE k.match_id = m.match_id AND (k.home_team = m.team OR k.away_team = m.team)) AS in_match
  FROM match_events m)
SELECT 'player_mismatch' AS rule, count(*) FILTER (WHERE (player IS NULL) <> (player_id IS NULL)) AS rows, count(DISTINCT match_id) FILTER (WHERE (player IS NULL) <> (player_id IS NULL)) AS matches FROM e
UNION ALL
SELECT 'player_id_not_whole' AS rule, count(*) FILTER (WHERE player_id IS NOT NULL AND (isnan(player_id) OR player_id <> floor(player_id))) AS rows, count(DISTINCT match_id) FILTER (WHERE player_id IS NOT NULL AND (isnan(player_id) OR player_id <> floor(player_id))) AS matches FROM e
UNION ALL
SELECT 'bad_clock' AS rule, count(*) FILTER (WHERE NOT coalesce(regexp_full_match("timestamp", '[0-9]{2}:[0-5][0-9]:[0-5][0-9][.][0-9]{3}'), false)) AS rows, count(DISTINCT match_id) FILTER (WHERE NOT coalesce(regexp_full_match("timestamp", '[0-9]{2}:[0-5][0-9]:[0-5][0-9][.][0-9]{3}'), false)) AS matches FROM e
UNION ALL
SELECT 'bad_minute' AS rule, count(*) FILTER (WHERE minute IS NULL OR minute < 0 OR minute > 150) AS rows, count(DISTINCT match_id) FILTER (WHERE minute IS NULL OR minute < 0 OR minute > 150) AS matches FROM e
UNION ALL
SELECT 'bad_location' AS rule, count(*) FILTER (WHERE location IS NOT NULL AND coalesce(len(location) < 2 OR location[1] IS NULL OR location[2] IS NULL OR isnan(location[1]) OR isnan(location[2]) OR location[1] < 0 OR location[1] > 120 OR location[2] < 0 OR location[2] > 80, true)) AS rows, count(DISTINCT match_id) FILTER (WHERE location IS NOT NULL AND coalesce(len(location) < 2 OR location[1] IS NULL OR location[2] IS NULL OR isnan(location[1]) OR isnan(location[2]) OR location[1] < 0 OR location[1] > 120 OR location[2] < 0 OR location[2] > 80, true)) AS matches FROM e
UNION ALL
SELECT 'unknown_match' AS rule, count(*) FILTER (WHERE NOT known) AS rows, count(DISTINCT match_id) FILTER (WHERE NOT known) AS matches FROM e
UNION ALL
SELECT 'team_not_in_match' AS rule, count(*) FILTER (WHERE known AND NOT in_match) AS rows, count(DISTINCT match_id) FILTER (WHERE known AND NOT in_match) AS matches FROM e
