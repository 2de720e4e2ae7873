-- Matches and goals per match at each stadium.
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
SELECT stadium, count(*) AS matches, CAST(sum(home_score + away_score) AS BIGINT) AS goals,
       sum(home_score + away_score) / count(*) AS goals_per_match,
       count(*) FILTER (WHERE home_score > away_score) AS home_wins
FROM latest WHERE stadium IS NOT NULL AND home_score IS NOT NULL AND away_score IS NOT NULL GROUP BY stadium
