-- Head-to-head record of every pair of teams that met.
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
p AS (SELECT least(home_team, away_team) AS team_a, greatest(home_team, away_team) AS team_b,
             CASE WHEN home_team < away_team THEN home_score ELSE away_score END AS ga,
             CASE WHEN home_team < away_team THEN away_score ELSE home_score END AS gb
      FROM latest WHERE home_score IS NOT NULL AND away_score IS NOT NULL AND home_team <> away_team)
SELECT team_a, team_b, count(*) AS matches, count(*) FILTER (WHERE ga > gb) AS team_a_wins,
       count(*) FILTER (WHERE ga < gb) AS team_b_wins, count(*) FILTER (WHERE ga = gb) AS draws,
       CAST(sum(ga) AS BIGINT) AS team_a_goals, CAST(sum(gb) AS BIGINT) AS team_b_goals
FROM p GROUP BY ALL
