-- Failing rows and matches per validation rule of the match feed.
SELECT 'null_match_id' AS rule, count(*) FILTER (WHERE match_id IS NULL) AS rows, count(DISTINCT match_id) FILTER (WHERE match_id IS NULL) AS matches FROM matches
UNION ALL
SELECT 'bad_date' AS rule, count(*) FILTER (WHERE NOT coalesce(regexp_full_match(match_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(match_date AS DATE) IS NOT NULL, false)) AS rows, count(DISTINCT match_id) FILTER (WHERE NOT coalesce(regexp_full_match(match_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(match_date AS DATE) IS NOT NULL, false)) AS matches FROM matches
UNION ALL
SELECT 'bad_kick_off' AS rule, count(*) FILTER (WHERE kick_off IS NOT NULL AND NOT regexp_full_match(kick_off, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9][.][0-9]{3}')) AS rows, count(DISTINCT match_id) FILTER (WHERE kick_off IS NOT NULL AND NOT regexp_full_match(kick_off, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9][.][0-9]{3}')) AS matches FROM matches
UNION ALL
SELECT 'same_teams' AS rule, count(*) FILTER (WHERE coalesce(home_team = away_team, false)) AS rows, count(DISTINCT match_id) FILTER (WHERE coalesce(home_team = away_team, false)) AS matches FROM matches
UNION ALL
SELECT 'negative_score' AS rule, count(*) FILTER (WHERE coalesce(home_score < 0, false) OR coalesce(away_score < 0, false)) AS rows, count(DISTINCT match_id) FILTER (WHERE coalesce(home_score < 0, false) OR coalesce(away_score < 0, false)) AS matches FROM matches
UNION ALL
SELECT 'half_score' AS rule, count(*) FILTER (WHERE (home_score IS NULL) <> (away_score IS NULL)) AS rows, count(DISTINCT match_id) FILTER (WHERE (home_score IS NULL) <> (away_score IS NULL)) AS matches FROM matches
