-- Matches in the match feed with no event rows.
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY match_id
      ORDER BY last_updated DESC NULLS LAST, match_date NULLS LAST, kick_off NULLS LAST,
               competition NULLS LAST, season NULLS LAST, home_team NULLS LAST, away_team NULLS LAST,
               home_score NULLS LAST, away_score NULLS LAST, match_week NULLS LAST,
               competition_stage NULLS LAST, stadium NULLS LAST, referee NULLS LAST,
               home_managers NULLS LAST, away_managers NULLS LAST, competition_id NULLS LAST,
               season_id NULLS LAST, source NULLS LAST) AS rn
    FROM matches) WHERE rn = 1)
SELECT match_id, match_date, home_team, away_team FROM latest l
WHERE NOT EXISTS (SELECT 1 FROM match_events e WHERE e.match_id = l.match_id)
