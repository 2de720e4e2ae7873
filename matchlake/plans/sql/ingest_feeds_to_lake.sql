-- Rows landed per feed and 'NA' marks turned into nulls.
SELECT 'competitions' AS dataset, (SELECT count(*) FROM competitions) AS rows, CAST(0 AS BIGINT) AS na_replaced
UNION ALL SELECT 'matches', (SELECT count(*) FROM matches), CAST(0 AS BIGINT)
UNION ALL SELECT 'match_events', count(*), CAST(count(*) FILTER (WHERE "player" = 'NA') + count(*) FILTER (WHERE "team" = 'NA') + count(*) FILTER (WHERE "timestamp" = 'NA') + count(*) FILTER (WHERE "type" = 'NA') + count(*) FILTER (WHERE "play_pattern" = 'NA') + count(*) FILTER (WHERE "foul_committed_card" = 'NA') + count(*) FILTER (WHERE "foul_committed_type" = 'NA') + count(*) FILTER (WHERE "pass_type" = 'NA') + count(*) FILTER (WHERE "pass_outcome" = 'NA') + count(*) FILTER (WHERE "position" = 'NA') + count(*) FILTER (WHERE "possession_team" = 'NA') + count(*) FILTER (WHERE "interception_outcome" = 'NA') + count(*) FILTER (WHERE "shot_outcome" = 'NA') AS BIGINT) FROM match_events
