-- Win, draw and loss record of every manager text.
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
    FROM matches) WHERE rn = 1), sides AS (
  SELECT competition_id, season_id, match_id, match_date, kick_off, home_team AS team, home_score AS own, away_score AS other, home_managers AS manager FROM latest
  UNION ALL
  SELECT competition_id, season_id, match_id, match_date, kick_off, away_team, away_score, home_score, away_managers FROM latest)
SELECT manager, count(*) AS matches, count(*) FILTER (WHERE own > other) AS won,
       count(*) FILTER (WHERE own = other) AS drawn, count(*) FILTER (WHERE own < other) AS lost
FROM sides WHERE manager IS NOT NULL AND own IS NOT NULL AND other IS NOT NULL GROUP BY manager
