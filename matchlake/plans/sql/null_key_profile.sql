-- Null profile of the key columns of the feeds.
SELECT 'competitions' AS table_name, 'competition_id' AS column_name, count(*) AS rows, count(competition_id) AS non_null, count(*) - count(competition_id) AS nulls, count(DISTINCT competition_id) AS distinct_values FROM competitions
UNION ALL
SELECT 'competitions' AS table_name, 'season_id' AS column_name, count(*) AS rows, count(season_id) AS non_null, count(*) - count(season_id) AS nulls, count(DISTINCT season_id) AS distinct_values FROM competitions
UNION ALL
SELECT 'matches' AS table_name, 'match_id' AS column_name, count(*) AS rows, count(match_id) AS non_null, count(*) - count(match_id) AS nulls, count(DISTINCT match_id) AS distinct_values FROM matches
UNION ALL
SELECT 'match_events' AS table_name, 'match_id' AS column_name, count(*) AS rows, count(match_id) AS non_null, count(*) - count(match_id) AS nulls, count(DISTINCT match_id) AS distinct_values FROM match_events
UNION ALL
SELECT 'match_events' AS table_name, 'player_id' AS column_name, count(*) AS rows, count(player_id) AS non_null, count(*) - count(player_id) AS nulls, count(DISTINCT player_id) AS distinct_values FROM match_events
UNION ALL
SELECT 'match_events' AS table_name, 'team_id' AS column_name, count(*) AS rows, count(team_id) AS non_null, count(*) - count(team_id) AS nulls, count(DISTINCT team_id) AS distinct_values FROM match_events
UNION ALL
SELECT 'passengers' AS table_name, 'passenger_id' AS column_name, count(*) AS rows, count(passenger_id) AS non_null, count(*) - count(passenger_id) AS nulls, count(DISTINCT passenger_id) AS distinct_values FROM passengers
