-- Matches whose event feed lacked columns, marked 'NA'.
WITH c_0 AS (SELECT match_id, 'player' AS column_name, count(*) FILTER (WHERE "player" = 'NA') AS rows, count(*) AS all_n FROM match_events GROUP BY match_id),
c_1 AS (SELECT match_id, 'team' AS column_name, count(*) FILTER (WHERE "team" = 'NA') AS rows, count(*) AS all_n FROM match_events GROUP BY match_id),
c_2 AS (SELECT match_id, 'timestamp' AS column_name, count(*) FILTER (WHERE "timestamp" = 'NA') AS rows, count(*) AS all_n FROM match_events GROUP BY match_id),
c_3 AS (SELECT match_id, 'type' AS column_name, count(*) FILTER (WHERE "type" = 'NA') AS rows, count(*) AS all_n FROM match_events GROUP BY match_id),
c_4 AS (SELECT match_id, 'play_pattern' AS column_name, count(*) FILTER (WHERE "play_pattern" = 'NA') AS rows, count(*) AS all_n FROM match_events GROUP BY match_id),
c_5 AS (SELECT match_id, 'foul_committed_card' AS column_name, count(*) FILTER (WHERE "foul_committed_card" = 'NA') AS rows, count(*) AS all_n FROM match_events GROUP BY match_id),
c_6 AS (SELECT match_id, 'foul_committed_type' AS column_name, count(*) FILTER (WHERE "foul_committed_type" = 'NA') AS rows, count(*) AS all_n FROM match_events GROUP BY match_id),
c_7 AS (SELECT match_id, 'pass_type' AS column_name, count(*) FILTER (WHERE "pass_type" = 'NA') AS rows, count(*) AS all_n FROM match_events GROUP BY match_id),
c_8 AS (SELECT match_id, 'pass_outcome' AS column_name, count(*) FILTER (WHERE "pass_outcome" = 'NA') AS rows, count(*) AS all_n FROM match_events GROUP BY match_id),
c_9 AS (SELECT match_id, 'position' AS column_name, count(*) FILTER (WHERE "position" = 'NA') AS rows, count(*) AS all_n FROM match_events GROUP BY match_id),
c_10 AS (SELECT match_id, 'possession_team' AS column_name, count(*) FILTER (WHERE "possession_team" = 'NA') AS rows, count(*) AS all_n FROM match_events GROUP BY match_id),
c_11 AS (SELECT match_id, 'interception_outcome' AS column_name, count(*) FILTER (WHERE "interception_outcome" = 'NA') AS rows, count(*) AS all_n FROM match_events GROUP BY match_id),
c_12 AS (SELECT match_id, 'shot_outcome' AS column_name, count(*) FILTER (WHERE "shot_outcome" = 'NA') AS rows, count(*) AS all_n FROM match_events GROUP BY match_id)
SELECT match_id, column_name, rows, rows = all_n AS all_rows FROM (SELECT * FROM c_0 UNION ALL SELECT * FROM c_1 UNION ALL SELECT * FROM c_2 UNION ALL SELECT * FROM c_3 UNION ALL SELECT * FROM c_4 UNION ALL SELECT * FROM c_5 UNION ALL SELECT * FROM c_6 UNION ALL SELECT * FROM c_7 UNION ALL SELECT * FROM c_8 UNION ALL SELECT * FROM c_9 UNION ALL SELECT * FROM c_10 UNION ALL SELECT * FROM c_11 UNION ALL SELECT * FROM c_12) WHERE rows > 0
