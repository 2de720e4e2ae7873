WITH deliveries AS (
  SELECT * FROM matches
  QUALIFY row_number() OVER (PARTITION BY match_id, last_updated ORDER BY match_date, kick_off NULLS LAST, competition,
    season, home_team, away_team, home_score NULLS LAST, away_score NULLS LAST, match_week NULLS LAST, competition_stage,
    stadium NULLS LAST, referee NULLS LAST, home_managers NULLS LAST, away_managers NULLS LAST, competition_id,
    season_id, source) = 1
), records AS (
  SELECT match_id, last_updated, row(match_date, kick_off, competition, season, home_team, away_team, home_score,
    away_score, match_week, competition_stage, stadium, referee, home_managers, away_managers, competition_id,
    season_id, source) AS record
  FROM deliveries
), changes AS (
  SELECT *, lag(record) OVER w IS NULL OR lag(record) OVER w IS DISTINCT FROM record AS is_new
  FROM records WINDOW w AS (PARTITION BY match_id ORDER BY last_updated)
), versions AS (
  SELECT match_id, last_updated, row_number() OVER w AS version, lead(last_updated) OVER w AS valid_to
  FROM changes WHERE is_new WINDOW w AS (PARTITION BY match_id ORDER BY last_updated)
)
SELECT match_id, version, last_updated AS valid_from, valid_to, d.* EXCLUDE (match_id, last_updated)
FROM versions JOIN deliveries d USING (match_id, last_updated)
