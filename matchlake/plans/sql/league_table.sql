-- Group-stage standings per competition season.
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
  SELECT competition_id, season_id, match_id, match_date, kick_off, away_team, away_score, home_score, away_managers FROM latest),
t AS (SELECT competition_id, season_id, team, count(*) AS played,
        count(*) FILTER (WHERE own > other) AS won, count(*) FILTER (WHERE own = other) AS drawn,
        count(*) FILTER (WHERE own < other) AS lost,
        CAST(sum(own) AS BIGINT) AS goals_for, CAST(sum(other) AS BIGINT) AS goals_against
      FROM sides WHERE match_id IN (SELECT match_id FROM latest WHERE competition_stage = 'Group Stage'
                                    AND home_score IS NOT NULL AND away_score IS NOT NULL)
      GROUP BY ALL)
SELECT competition_id, season_id,
       CAST(row_number() OVER (PARTITION BY competition_id, season_id
            ORDER BY 3 * won + drawn DESC, goals_for - goals_against DESC, goals_for DESC, team) AS INTEGER) AS position,
       team, played, won, drawn, lost, goals_for, goals_against, goals_for - goals_against AS goal_difference,
       3 * won + drawn AS points
FROM t
