-- First and last match date, span and match days per competition season.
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
    FROM matches) WHERE rn = 1),
d AS (SELECT competition_id, season_id, try_cast(match_date AS DATE) AS d FROM latest
      WHERE regexp_full_match(match_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}'))
SELECT competition_id, season_id, min(d) AS first_date, max(d) AS last_date,
       CAST(max(d) - min(d) + 1 AS INTEGER) AS days, count(DISTINCT d) AS match_days
FROM d WHERE d IS NOT NULL GROUP BY ALL
